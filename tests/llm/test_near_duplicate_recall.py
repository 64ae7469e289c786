"""Near-duplicate classes against comparing all pairs, on made-up groups that are hard to tell apart."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from talentgrid.llm.components import linked_classes
from talentgrid.llm.near_duplicates import SIMILARITY, element_weights, near_duplicate_classes, similar_pairs


def runs(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def all_links(texts: list[str]) -> list[tuple[int, int]]:
    """Every pair of texts with at least 0.8 of their runs of five words in common."""
    sets = [frozenset(runs(text)) for text in texts]
    out = []
    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if shared >= 0.8 * (len(one) + len(sets[j]) - shared):
                out.append((j, i))
    return out


def passage_sharers(pick: random.Random) -> list[str]:
    """A thousand texts that share a long passage; every second text is also close to the one before."""
    common = [f"c{k}" for k in range(150)]
    own = [[f"t{i // 2}w{k}" for k in range(25)] for i in range(1000)]
    return [" ".join([*common, *words, *(f"u{i}v{k}" for k in range(pick.randint(0, 12)))]) for i, words in enumerate(own)]


def edited_copies(pick: random.Random) -> list[str]:
    """Copies of one text, each with a few words of its own in other places."""
    origin = [f"o{k}" for k in range(200)]
    texts = []
    for i in range(600):
        words = list(origin)
        for at in pick.sample(range(200), pick.randint(1, 9)):
            words[at] = f"e{i}x{at}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("group", [passage_sharers, edited_copies])
def test_links_equal_those_of_all_pairs(spark, group):
    texts = group(random.Random(6))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    links = all_links(texts)
    together = sum(classes[a] == classes[b] for a, b in links)
    assert len(links) > 400 and together >= 0.97 * len(links)
    lowest = list(range(len(texts)))
    for a, b in sorted(links):  # classes by links that are a little below the threshold may join, but no others
        low, high = sorted((lowest[a], lowest[b]))
        lowest = [low if x == high else x for x in lowest]
    assert len(set(classes.values())) >= 0.95 * len(set(lowest))


def test_alike_texts_are_linked_among_many_holders_of_all_their_runs(spark):
    """Made-up texts of ten passages out of twenty; those that are edited are never the least changed with a passage."""
    pick = random.Random(4)
    passages = [" ".join(f"p{i}w{k}" for k in range(20)) for i in range(20)]

    def text(chosen: list[int], edit: str = "") -> str:
        return " and so it goes ".join([passages[i] for i in chosen] + [edit] * bool(edit))

    texts = [text(sorted(pick.sample(range(20), 10))) for _ in range(300)]
    for i in range(40):
        chosen = sorted(pick.sample(range(20), 10))
        texts += [text(chosen, f"e{i}x f{i}x g{i}x"), text(chosen, f"e{i}y f{i}y g{i}y")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one_bucket = spark.createDataFrame([(i, [1]) for i in range(len(texts))], "doc_id long, bands array<long>")
    links = similar_pairs(docs, one_bucket, element_weights(docs), SIMILARITY)
    classes = {r.member: r.class_id for r in linked_classes(links).collect()}
    alike = all_links(texts)
    assert len(alike) >= 40 and all(classes.get(a, a) == classes.get(b, b) for a, b in alike)
