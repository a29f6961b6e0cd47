"""Scores, archives, packing and url verdicts on small made-up tables."""

from __future__ import annotations

import io
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from belated.llm import count_filter, host_trust, packing, shingles, toxicity, warc
from belated.llm.common import read_table

random.seed(3)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, " ".join(random.choices(["the", "Cat", "sat", "on", "mat", f"w{i}"], k=30))) for i in range(60)]
    return spark.createDataFrame([*rows, (60, None), (61, ""), (None, "the cat"), (5, rows[5][1])], "doc_id long, text string")


def test_exact_token_scores_with_frequent_and_rare_tokens(texts):
    how = count_filter.FilterModel(common=4)
    rows = [(r.doc_id, (r.text or "").encode().lower().split() + [b""]) for r in texts.collect()]
    counts = Counter(w for _, ws in rows for w in ws)
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    expected = sorted((i or -1, len(ws), sum(math.log10((counts[w] + 0.1) / total) for w in ws)) for i, ws in rows)
    got = sorted((r.doc_id or -1, r.n_known, r.base_score) for r in count_filter.score_texts(texts, texts, how).collect())
    for a, b in zip(expected, got, strict=True):
        assert a[:2] == b[:2] and b[2] == pytest.approx(a[2])
    unknown = count_filter.score_texts(texts, texts.limit(0), how)
    assert unknown.agg({"n_known": "sum"}).first()[0] == 0


def test_words_of_many_texts_have_the_hashes_of_single_words():
    # Made up for the test, the broken characters too.
    texts = ["", "The the\tTHE end\n", " \x0b", "12345678 123456789 1234567", "a\x00 a \x1c\x85\xa0b \u00c9t\u00c9",
             "w" * 64 + " " + "w" * 65 + " " + "w" * 700, "\ud800 last"]
    one_by_one = shingles.WordHashes()
    for some in (texts, texts[:1], texts[-1:], texts[2:3] * 3):
        found = shingles.hashed_words(some)
        assert [own.tolist() for own in found] == [one_by_one(shingles.plain_words(text)).tolist() for text in some]


def test_filter_keeps_every_entry_of_every_slice(spark):
    how = count_filter.FilterModel()
    counts = spark.range(30_000).selectExpr("xxhash64(id) AS gram", "1 + id % 9 AS count")
    bits = np.zeros((3, 1 << 15), np.uint8)
    for part in count_filter.build_filter(counts, 3, how).collect():
        bits[part.n] = np.frombuffer(part.bits, np.uint8)
    rows = counts.toPandas()
    entered = np.floor(np.log2(rows["count"])) + 1
    held = count_filter.stored_steps(rows.gram.to_numpy().view(np.uint64), bits.ravel(), how)
    assert (held >= entered).all() and (held == entered).mean() > 0.8


@pytest.mark.parametrize("order, room", [(1, 8), (2, 1 << 12), (3, 1 << 12)])
def test_scores_are_the_same_when_the_filter_is_spread_over_tasks(texts, order, room):
    training = texts.where("doc_id % 3 <> 0")
    whole, parts = ([(r.doc_id or -1, r.score) for r in count_filter.score_texts(texts, training, how).collect()]
                    for how in (count_filter.FilterModel(order=order, room=room),
                                count_filter.FilterModel(order=order, room=room, most_bytes=200)))
    for a, b in zip(sorted(whole), sorted(parts), strict=True):
        assert a[0] == b[0] and a[1] == pytest.approx(b[1], rel=1e-12)


def test_a_spread_filter_gives_the_same_false_counts(spark, sf01):
    # At the usual room, some n-grams that were never seen seem to be in the filter: on either way the same ones.
    docs = read_table(spark, sf01, "documents")
    whole, parts = ({r.doc_id: r.score for r in count_filter.score_texts(docs, docs.where("doc_id % 10 <> 0"), how).collect()}
                    for how in (count_filter.FilterModel(), count_filter.FilterModel(most_bytes=20_000)))
    assert len(whole) > 900 and parts == pytest.approx(whole, rel=1e-12)


def test_frequent_grams_come_in_packed_parts(texts, monkeypatch):
    counts = count_filter.count_grams(texts, count_filter.FilterModel())
    whole, _, _ = count_filter.for_every_task(counts, count_filter.FilterModel(room=1 << 12))
    # Neither rows nor columns of single n-grams may gather at Spark's driver.
    monkeypatch.setattr(type(texts), "toPandas", None)
    part, _, _ = count_filter.for_every_task(counts, count_filter.FilterModel(room=1 << 12, most_bytes=1000))
    assert 0 < len(part.grams) <= 1000 // 9 and part.grams.nbytes + part.held.nbytes == 9 * len(part.grams)
    assert (part.grams[1:] > part.grams[:-1]).all()
    assert part.steps(part.grams).all() and (part.steps(part.grams) == whole.steps(part.grams)).all()


def test_held_out_toxicity(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    scores = toxicity.score(docs, toxicity.train(docs, labels.where("doc_id % 4 <> 2")))
    held = scores.join(labels.where("doc_id % 4 = 2"), "doc_id").toPandas()
    assert ((held.score >= 0.3) == (held.toxic == 1)).mean() > 0.9
    assert scores.count() == docs.count()
    assert toxicity.train(docs, labels.limit(0)).buckets.size == 0


def test_archives_round_trip_from_any_byte_range(spark, tmp_path):
    noise = "".join(chr(random.randint(32, 0x2FF)) for _ in range(5000))
    rows = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "v", noise), (None, "w", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "warc"))
    for size in (101, 1 << 20):
        got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "warc"), size).collect()}
        assert len(got) == len(rows)
        assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}
        assert bytes(got[5].payload).decode() == noise and got[1].payload_bytes == 4 and got[1].payload is None


def test_magic_bytes_inside_a_record_start_no_record():
    record = b"WARC/1.1\r\n\r\n" + b"\x1f\x8b\x08" * 50
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    data = (packer.compress(record) + packer.flush()) * 3

    class File(io.BytesIO):
        def read_at(self, size, at):
            return data[at:at + size]

    cuts = sorted({0, len(data), *random.sample(range(len(data)), 9)})
    assert [r for a, b in zip(cuts, cuts[1:]) for r in warc.records_in(File(), a, b)] == [record] * 3


def _packed(counts, window, spare):
    """Where every piece goes, and how full each sequence is; checks that nothing is lost and no gap is left."""
    lengths = np.repeat(list(counts), list(counts.values()))
    ranks = np.concatenate([np.arange(n) for n in counts.values()])
    found = packing.Places(packing.plan_windows(counts, window, spare)).find(lengths, ranks)
    for piece, parts in found.sort_values("skip").groupby("piece"):
        assert [*parts["skip"], lengths[piece]] == [0, *parts["take"].cumsum()]
    ends: dict[int, int] = {}
    for row in found.sort_values(["sequence_id", "offset"]).itertuples():
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.take
    assert max(ends.values()) <= window and sorted(ends) == list(range(len(ends)))
    return found, ends


def test_windows_are_filled_without_gaps():
    counts = {n: random.randint(0, 50) for n in range(1, 101)}
    # So much room may be left that no piece is cut.
    found, ends = _packed(counts, 100, spare=100)
    assert len(found) == sum(counts.values())
    # Room is left only where no piece that was still to be placed would have fitted.
    shortest_later = 101
    for fill in sorted(ends, reverse=True):
        assert 100 - ends[fill] < shortest_later
        shortest_later = min(shortest_later, found["take"][found.sequence_id == fill].min())


@pytest.mark.parametrize("counts", [{55: 10_000}, {70: 3, 51: 900, 99: 41}, {100: 5, 60: 1}, {1: 7},
                                    {n: 3 * n % 17 for n in range(40, 101)}], ids=str)
def test_pieces_are_cut_where_whole_ones_leave_room(counts):
    _, ends = _packed(counts, 100, spare=1)
    assert all(end >= 99 for sequence, end in ends.items() if sequence < len(ends) - 1)


def test_packed_ids_are_the_tokenizers(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(texts, path, window=16, keep_ids=True).toPandas()
    filled = got.groupby("sequence_id").length.sum()
    assert (filled[filled.index < len(filled) - 1] == 16).all()
    plain = packing.pack_documents(texts, path, window=16).toPandas()
    keys = ["doc_id", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert sorted(plain[keys].fillna(-1).itertuples(index=False)) == sorted(got[keys].fillna(-1).itertuples(index=False))
    assert (got.ids_crc32 == [zlib.crc32(np.asarray(i, "<u4").tobytes()) for i in got.ids]).all()
    whole = {i: [t for ids in g.sort_values("start").ids for t in ids] for i, g in got[got.doc_id != 5].groupby("doc_id")}
    for row in texts.where("doc_id <> 5").collect():
        assert whole[row.doc_id] == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]


def test_word_by_word_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, tokenizer = packing.WordIds(path), Tokenizer.from_file(path)
    # Made-up words with case, accents, marks, digits and odd spaces.
    for text in ["", " \n ", "And, and AND... and!?", "It's DON'T. 'tis ''s", "L'Été, été; x²!",
                 "a_b 12.5% a\tb\r\nc", "ΟΔΟΣ. 日本語。", "a<|endoftext|>b <|endoftext|>"]:
        ids = np.frombuffer(known.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_trust_and_distrust_follow_links(spark):
    link = '<a class=x href="https://{}/p">'.format
    rows = [(1, "http://good.org/", link("Friend.net")), (2, "http://friend.net/a", None), (3, "http://farm.net/x?y", link("bad.com")),
            (4, "http://bad.com/spam/1", ""), (5, "http://new.net", ""), (6, None, None), (7, "no host", "")]
    rules = (host_trust.Rule("allow", "org/"), host_trust.Rule("block", "com/"), host_trust.Rule("allow", "bad.com/spam/2"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_urls(pages, rules).collect()}
    assert got == {1: ("good.org", "/", "org/", "allow"), 2: ("friend.net", "/a", None, "allow"), 3: ("farm.net", "/x", None, "block"),
                   4: ("bad.com", "/spam/1", "com/", "block"), 5: ("new.net", "", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("", "", None, "allow")}


def test_scores_spread_until_they_settle(spark):
    # Fourteen hosts in a row lead to a blocked one; two more also link to each other.
    names = [f"h{i}.net" for i in range(14)] + ["bad.com"]
    edges = [*itertools.pairwise(names), ("h3.net", "h1.net"), ("h1.net", "h3.net")]
    pages = spark.createDataFrame([(i, f"http://{a}/", f'<a href="http://{b}/">') for i, (a, b) in enumerate(edges)]
                                  + [(99, "http://bad.com/", "")], "page_id long, url string, html string")
    got = host_trust.judge_urls(pages, [host_trust.Rule("block", "com/")]).collect()
    assert {r.verdict for r in got} == {"block"}
    back = Counter(b for _, b in edges)
    expected = {}
    for _ in range(300):
        expected = {h: 0.15 * (h == "bad.com") + 0.85 * sum(expected.get(b, 0) / back[b] for a, b in edges if a == h) for h in names}
    assert {r.host: r.distrust for r in got} == pytest.approx(expected, rel=1e-3)


def test_each_range_of_an_archive_has_its_task(spark, tmp_path):
    # Letters in random order, so that archives stay large.
    rows = [(i, f"https://a.org/{i}", "".join(random.choices("abcdefghijklmnop", k=3000))) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    path = f"{tmp_path}/warc"
    warc.write_archives(pages, path)
    sizes = [f.stat().st_size for f in (tmp_path / "warc").iterdir() if f.name.startswith("part")]
    ranges = sum(-(-size // 20_000) for size in sizes)
    read = warc.read_archives(spark, path, range_bytes=20_000)
    assert ranges > 10 and read.rdd.getNumPartitions() == ranges
    assert sorted((r.page_id, r.payload.decode()) for r in read.collect()) == [(i, html) for i, _, html in rows]
