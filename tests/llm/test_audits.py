"""Exact copies, filter interactions and source divergence against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from talentgrid.llm import exact_copies, filter_audit

COLUMNS = "doc_id long, text string, lang string, source string, row int, digest string, part int, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies up to large groups, other case, nulls, empty and very long texts, clashing columns."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdÉéß中", k=pick.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(pick.choices(words, k=pick.choice([5, 99, 100, 130]))) for _ in range(90)]
    texts += [f"{t} # {i}" for i, t in enumerate(texts[:10])] + [t.upper() for t in texts[10:20]] + texts[20:30]
    texts += ["Same Text"] * 60 + ["same text", "É", "é", None, "", " \n", "A B\x0bC\x1cD", " ".join(f"w{i}" for i in range(120)), "Xy " * 50_000]
    pick.shuffle(texts)
    return [(3 * i - 50, text, pick.choice(["en", "de", "", None]), pick.choice(["s1", "s2", "é", None, ""]), 1, "x", 2, 3)
            for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.mark.parametrize("most", [4, 10_000])
def test_exact_copies_equal_a_plain_grouping(docs, rows, most):
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[lower(text or "")].append(doc_id)
    want = {(i, max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in ids.items() for i in own}
    found = exact_copies.exact_copies(docs, most).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == want
    kept = exact_copies.without_copies(docs, most)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(max, ids.values()))


def test_exact_copies_with_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (5, "b"), (5, "b"), (5, "c"), (1, "a")], "doc_id long, text string")
    found = exact_copies.exact_copies(docs)
    assert sorted((r.keep_id, r.group_size) for r in found.where("kept").collect()) == [(1, 3), (5, 1), (5, 2)]
    assert Counter(tuple(r) for r in exact_copies.without_copies(docs).collect()) == {(5, "b"): 1, (5, "c"): 1, (1, "a"): 1}
    assert exact_copies.exact_copies(docs.limit(0)).collect() == exact_copies.without_copies(docs.limit(0)).collect() == []


def test_frequent_texts_are_all_found(spark):
    pick = random.Random(4)
    texts = [f"t{min(int(pick.expovariate(0.05)), 400)}" for _ in range(4000)]
    digests = spark.createDataFrame([(t.encode(),) for t in texts], "digest binary").repartition(7)
    found = {r.digest.decode() for r in exact_copies.frequent_digests(digests, 50).collect()}
    assert len(found) <= 50 and {t for t, n in Counter(texts).items() if n > 2 * len(texts) / 50} <= found


def failed_filters(rows) -> dict[int, str]:
    first, out = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = WORD.findall(text)
        out[doc_id] = "".join(f for f, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), first.setdefault(text, doc_id) != doc_id)) if fails)
    return out


def test_filter_report_equals_running_every_order(spark, docs, rows):
    pick = random.Random(5)
    marks = {r[0]: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for r in rows[::2]}
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(None, 1, 1), (9999, 1, 1)], "doc_id long, quality int, toxic int")
    failed, parts = failed_filters(rows), defaultdict(list)
    for doc_id, _, lang, *_ in rows:
        parts[lang or ""].append(doc_id)
    want, shapley = {}, Counter()
    for part, ids in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                shapley[part, f] += len(gone)
                want[part, order, step] = (
                    len(left), len(gone), sum(f in failed[i] for i in ids) - len(gone), sum(failed[i] == f for i in ids),
                    sum(marks.get(i, (0, 0))[0] == 1 for i in gone), sum(marks.get(i, (0, 0))[1] == 1 for i in gone))
    want = {key: (*figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in want.items()}
    found = filter_audit.filter_interactions(docs, labels).collect()
    assert len(found) == 600 * len(parts) and {tuple(r)[:3]: tuple(r)[3:] for r in found} == want
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
    assert filter_audit.filter_interactions(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def divergences(rows, min_docs):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [lower(t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))

    def share(own, kept, term):
        return 1 + 10**9 * (own[term] + 2) // (sum(own[t] for t in kept) + 2 * len(kept))

    def f(p, q):
        return (p - q) * (p - q) // (p + q)

    for (lang, source), own in counts.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())
        pairs = [(s, sum(f(share(own, kept, t), share(c, kept, t)) for t in kept)) for (other, s), c in counts.items() if other == lang and s != source]
        terms = [(t, f(share(own, kept, t), share(whole, kept, t))) for t in kept if own[t] and share(own, kept, t) > share(whole, kept, t)]
        for part, found in (("pair", pairs), ("term", terms)):
            for rank, (item, value) in enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode())), 1):
                if part == "pair" or rank <= 10:
                    yield lang, source, part, item, value, rank
