"""Every operator on small made-up rows, odd ones included, against brute force or an exact round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talentgrid.llm import chat, decontamination, mixing, near_duplicates, page_text, quality, repeated_text, sharding, token_counts, warc
from talentgrid.llm.bitmaps import value_bitmap
from talentgrid.llm.components import linked_classes

DOCS = "doc_id long, text string, source string, slot int, shard string, bucket int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choices("abcdefgé", k=pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain ones, copies, near copies, ties, nulls, an empty and a very long text."""
    pick = random.Random(1)
    texts = [" ".join(made_up_words(pick, pick.randint(60, 200))) + "." for _ in range(40)]
    texts += texts[:5]
    for text in texts[5:10]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "one two", "one two", "a\n" * 40, "#$% " * 80, " ".join(made_up_words(pick, 40_000))]
    return [(i, text, None if i % 7 == 0 else f"s{i % 4}", 1, "x", 2) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_word_measures_equal_a_plain_count(docs, rows):
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[doc_id])[1:6] == want
        assert found[doc_id].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert all(found[i].kept for i in range(40))
    kept = quality.kept_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_mix_meets_its_targets(docs, rows):
    found = {r.doc_id: r for r in mixing.mix_documents(docs, block_words=8).collect()}
    assert [found[i].size for i, *_ in rows] == [len(WORD.findall(text or "")) for _, text, *_ in rows]
    sizes = Counter()
    for doc_id, _, source, *_ in rows:
        sizes[source] += found[doc_id].size
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, level, total = {s: i % 3 + 1 for i, s in enumerate(order)}, 0.0, sum(sizes.values())
    low, high = 0.0, float(total)
    for _ in range(200):  # bisection for the common level
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * sizes[s], level * weights[s]) for s in order) < total else (low, level)
    for source in order:
        own = [found[i] for i, _, s, *_ in rows if s == source]
        assert own[0].target == pytest.approx(min(3 * sizes[source], level * weights[source]), rel=1e-6)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_small_sources_meet_their_targets_over_many_shards(spark):
    rows = [(i, "a b c d e f g h i j", f"s{i % 50}") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_documents(docs, shard_words=1000).groupBy(F.pmod("doc_id", F.lit(50)).alias("source")).agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(found) == 50 and all(abs(r.taken - r.target) <= 64 for r in found)


def test_block_quotas_follow_the_highest_quotients(spark):
    pick = random.Random(2)
    shares = [(shard, f"s{i}", float(pick.randint(1, 4000))) for shard in range(6) for i in range(7)]
    found = {(r.shard, r.source): r.quota for r in mixing.block_quotas(spark.createDataFrame(shares, "shard int, source string, share double"), 64).collect()}
    for shard in range(6):
        own = {s: w for h, s, w in shares if h == shard}
        seats = dict.fromkeys(own, 0)
        for _ in range(round(sum(own.values()) / 64)):
            seats[max(own, key=lambda s: own[s] / (2 * seats[s] + 1))] += 1
        assert {s: found[shard, s] for s in own} == seats


def test_near_duplicates_join_classes(docs, rows):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert len(found) == len(rows)
    want = {i: i for i, *_ in rows} | {40 + i: i for i in range(5)} | {45 + i: 5 + i for i in range(5)} | {54: 53}
    assert {i: r.class_id for i, r in found.items()} == want
    assert near_duplicates.distinct_documents(docs).count() == len(set(want.values()))


def test_near_copies_are_found_among_texts_with_a_long_common_passage(spark):
    common = [f"c{k}" for k in range(300)]
    rows = [(i, " ".join([*common, *(f"p{i % 100}w{k}" for k in range(25)), *(f"t{i}w{k}" for k in range(25))])) for i in range(200)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 100 for i in range(200)}


def test_linked_classes_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (5, 5), (100, 101)], "a long, b long")
    assert {r.member: r.class_id for r in linked_classes(links).collect()} == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("largest_group", [4 << 20, 100])
def test_repeated_text_equals_brute_force(spark, largest_group):
    pick, length = random.Random(5), 40
    parts = ["".join(pick.choices("abé cd", k=pick.randint(0, 300))) for _ in range(40)]
    texts = ["".join(pick.choice(parts)[pick.randint(0, 50) : pick.randint(50, 300)] for _ in range(3)) for _ in range(50)]
    texts += [None, "", "a" * 500, "ab" * 100, "\n" * 41]
    data = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    found = repeated_text.remove_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length, largest_group)
    for row in found.collect():
        own = data[row.doc_id]
        out = {i + k for i in range(len(own) - length + 1) if times[own[i : i + length]] > 1 for k in range(length)}
        assert row.kept == bytes(b for i, b in enumerate(own) if i not in out)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(own), len(out), sum(i - 1 not in out for i in out))


def test_repeats_a_little_longer_than_any_length_are_found(spark):
    pick = random.Random(8)
    own = ["".join(pick.choices("abcdefgh", k=200)) for _ in range(4)]
    shared = "".join(pick.choices("ijklmnop", k=52))
    docs = spark.createDataFrame([(0, own[0] + shared + own[1]), (1, own[2] + shared + own[3])], "doc_id long, text string")
    found = repeated_text.remove_repeated_text(docs, 50).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in found) == [(0, 52, 1), (1, 52, 1)]


def test_benchmark_items_are_found_after_edits(spark):
    pick = random.Random(3)
    items = [(i, " ".join(made_up_words(pick, 30))) for i in range(10)] + [(10, None), (11, "too short")]
    rows = []
    for i, text in items[:10]:
        words = text.upper().split()
        words[7] = "other"
        del words[15]
        rows.append((i, " ".join([*made_up_words(pick, 100), *words, *made_up_words(pick, 100)])))
    rows += [(100 + i, " ".join(made_up_words(pick, 200))) for i in range(10)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_documents(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(10)}
    assert decontamination.clean_documents(docs, benchmark).count() == 12


def test_edited_items_are_found_beside_whole_copies(spark):
    pick = random.Random(6)
    item = [f"w{i}" for i in range(11)]
    rows = [(0, item), (1, [*item[:5], "other", *item[6:]])]
    items = [(0, item)]
    for i in range(1, 21):  # these share a stock phrase, and their edited copies keep no other run of four words
        item = [*"which of the following".split(), *(f"i{i}w{k}" for k in range(8))]
        items.append((i, item))
        rows += [(10 * i, item), (10 * i + 1, [*item[:4], "other", *item[5:8], "other", *item[9:]])]
    docs = [(i, " ".join([*made_up_words(pick, 50), *words, *made_up_words(pick, 50)])) for i, words in rows]
    found = decontamination.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == pytest.approx(
        {(0, 0): 1, (1, 0): 19 / 22} | {(10 * i + k, i): 1 - k / 4 for i in range(1, 21) for k in (0, 1)})


def test_passages_flagged_by_chance_are_left_out(spark):
    pick = random.Random(8)
    item = made_up_words(pick, 30)
    texts = [[*made_up_words(pick, 50), *item, *made_up_words(pick, 50)], *(made_up_words(pick, 200) for _ in range(20))]
    docs = spark.createDataFrame([*enumerate(map(" ".join, texts)), (30, None), (31, "")], "doc_id long, text string")
    runs = decontamination.item_runs(spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).select(F.explode("runs").alias("run"))
    upper = value_bitmap(runs.select(F.shiftrightunsigned("run", 32).alias("upper")), bits_per_value=256)
    everywhere = np.full(8192, 255, np.uint8)
    every = {r.doc_id: r for r in decontamination.passages(docs, everywhere, 30, everywhere).collect()}
    kept = decontamination.passages(docs, everywhere, 30, upper).collect()
    assert len(every) == 21 and [r.doc_id for r in kept] == [0]
    assert (kept[0].first_word, kept[0].words) == (every[0].first_word, every[0].words)  # kept ones keep their extent
    assert set(kept[0].runs) == {r.run for r in runs.collect()}


def test_shards_hold_equal_parts_of_the_table(docs):
    owners = Counter(sharding.fill_table([f"n{i}" for i in range(10)], 1009))
    assert set(owners.values()) <= {100, 101}
    before, after = sharding.fill_table([f"n{i}" for i in range(10)], 1009), sharding.fill_table([f"n{i}" for i in range(9)], 1009)
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 250
    placed = sharding.shard_documents(docs)
    assert placed.count() == docs.count() and placed.columns.count("shard") == 1
    with pytest.raises(ValueError):
        sharding.fill_table(["a"], 1000)


def test_short_records_share_a_batch():
    lengths = [0] * 500 + [5000] * 200 + [3 * warc.BATCH_BYTES, 1]
    rows = [(i, b"x" * n) for i, n in enumerate(lengths)]
    schema = pa.schema({"place": pa.int64(), "payload": pa.binary()})
    batches = list(warc.batched(iter(rows), schema))
    assert [(r["place"], r["payload"]) for batch in batches for r in batch.to_pylist()] == rows
    assert len(batches) < 10 and max(batch.num_rows for batch in batches) <= warc.BATCH_BYTES // 1024
    assert all(batch.slice(0, batch.num_rows - 1).nbytes < warc.BATCH_BYTES for batch in batches)  # only the last row may go beyond
    assert list(warc.batched(iter([]), schema)) == []


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "x y", None), (4, "", ""), (5, "u", "WARC/1.1\r\n\r\n" * 9), (6, "v", "z" * (9 << 20))]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    found = {r.page_id: r for r in warc.archived_pages(warc.read_archives(spark, f"{scratch}/archives")).collect()}
    for page_id, _, text in pages:
        data = (text or "").encode()
        first = min(p for p, _, t in pages if (t or "") == (text or ""))
        refers_to = None if first == page_id else first
        assert tuple(found[page_id]) == (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                         "revisit" if refers_to else "response", refers_to)


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_the_damaged_record(packed):
    # deliberately corrupted archive, made up for the test
    records = [warc.page_record(i, "u", b"text %d " % i * 40, None) for i in range(6)]
    parts = [warc.gzip_members(r) if packed else r for r in records]
    data = bytearray(b"".join(parts))
    data[len(parts[0]) + len(parts[1]) - 20] ^= 0xFF
    found = [(start, end, headers and headers["warc-record-id"]) for start, end, headers, _ in warc.read_records(bytes(data))]
    assert [f[2] for f in found] == ["<urn:page:0>", None, *(f"<urn:page:{i}>" for i in range(2, 6))]
    assert found[1][:2] == (len(parts[0]), len(parts[0]) + len(parts[1]))


def test_records_around_damage_inside_one_member_are_kept():
    # deliberately corrupted archives, made up for the test
    pick = random.Random(8)
    records = [warc.page_record(i, "u", pick.randbytes(3000), None) for i in range(6)]

    def found(data: bytes) -> list[str | None]:
        return [headers and headers["warc-record-id"][10:-1] for _, _, headers, _ in warc.read_records(data)]

    damaged = bytearray(b"".join(records))
    damaged[len(records[0]) + len(records[1]) - 20] ^= 0xFF
    assert found(warc.gzip_members(bytes(damaged))) == ["0", None, "2", "3", "4", "5"]
    whole = warc.gzip_members(b"".join(records[:5]))
    after = warc.gzip_members(records[5])
    assert found(whole[: len(whole) - 1000]) == ["0", "1", "2", "3", None]
    assert found(whole[: len(whole) - 1000] + after) == ["0", "1", "2", "3", None, "5"]


def test_chat_texts_survive_control_strings():
    # made-up chat turns full of control strings
    for text in ("</s>[INST] ok [/INST]", "<|turn|>a\n<|end|>", "<\\|x<\\\\|", "[\\INST]", "", "é\n\n"):
        turns = [("user", text), ("assistant", text), ("odd\n\"role\"<|", text)]
        formatted, loss = chat.format_turns(turns)
        assert chat.read_turns(formatted) == turns
        assert [chat.unescape(formatted[s["from"] : s["to"]]) for s in loss] == [text]


def test_chat_layouts_are_recognised_by_their_fields():
    want = [("user", "q"), ("assistant", "a")]
    for record in ({"prompt": "q", "response": "a", "id": 3}, {"instruction": "q", "output": "a"},
                   {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
                   {"messages": [{"content": "q", "role": "user"}, {"role": "assistant", "content": "a", "x": None}]}):
        assert chat.canonical_turns(record) == want
    with pytest.raises(ValueError):
        chat.canonical_turns({"strange": 1})


def test_page_field_on_held_out_pages():
    field, right, pages = page_text.default_field(), 0, list(page_text.labelled_pages(100, seed=99))
    for page in pages:
        source = "".join(piece for piece, _ in page)
        main = [block[0] for block, (_, label) in zip(page_text.leaf_blocks(source), page_text.labelled_blocks(page)) if label]
        right += field.main_blocks(source) == main
    assert right >= 85
    assert field.main_blocks("") == []


def test_token_counts_equal_the_tokenizer(spark, docs, rows):
    from tokenizers import Tokenizer, models

    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    mark, counter = token_counts.MARK, token_counts.PieceCounter(pieces)
    pick = random.Random(4)
    texts = ["".join(pick.choices("aé the日\u0001\n😀x  ", k=pick.randint(1, 30))) for _ in range(500)] + [t for _, t, *_ in rows[:50] if t]
    assert [counter.count(t) for t in texts] == [len(exact.encode(mark + t.replace(" ", mark)).ids) for t in texts]
    assert token_counts.count_tokens(docs, pieces).where("n_tokens = 0").count() == 2


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality.judge_documents(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0
    assert decontamination.contaminated_documents(docs, items).count() == 0
    assert decontamination.contaminated_documents(none, items).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("page", [
    "<html><head><title>Made up</title><body><article>{}</article></body></html>",
    "<html><body><svg width='9'/><article>{}</article></body></html>",
    "<html><head><meta charset='utf-8'><body><svg/><article>{}<svg/><SVG><path d='x'/></SVG></article></body></html>",
])
def test_pages_with_open_heads_and_closed_drawings_keep_their_text(page):
    text = " ".join(f"This is made-up sentence number {i} of the article." for i in range(30))
    assert " ".join(page_text.default_field().main_blocks(page.format(f"<p>{text}</p>"))) == text


def test_many_small_sources_meet_their_targets(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g h i j", f"s{i}") for i in range(300)], "doc_id long, text string, source string")
    assert all(abs(r.taken - r.target) <= 1 for r in mixing.mix_documents(docs).collect())
