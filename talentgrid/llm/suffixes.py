"""Sorting suffixes of a byte buffer as deep as it takes to find strings that occur twice."""

from __future__ import annotations

import numpy as np


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of the `starts` in `data`, in order, whose next `length` bytes also follow another start.

    Suffixes are sorted by eight bytes at a time. Only groups that the next bytes
    split are sorted again, and a suffix that is alone in its group is done.
    """
    if len(starts) < 2:
        return starts[:0]
    eight = np.ndarray((len(data),), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), 0, (1,))
    order, group = starts.copy(), np.zeros(len(starts), np.int64)
    for depth in range(0, length, 8):
        word = eight[order + depth].astype(np.uint64) >> np.uint64(8 * max(0, depth + 8 - length))
        together = group[1:] == group[:-1]
        split = group[1:][together & (word[1:] != word[:-1])]
        if not len(split):
            continue
        again = np.zeros(group[-1] + 1, bool)
        again[split] = True
        at = np.flatnonzero(again[group])
        by = at[np.lexsort((word[at], group[at]))]
        order[at], word[at] = order[by], word[by]
        first = np.append(True, ~together | (word[1:] != word[:-1]))
        shared = ~(first & np.append(first[1:], True))
        order, group = order[shared], np.cumsum(first)[shared]
        if not len(order):
            break
    return np.sort(order)
