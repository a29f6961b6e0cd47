"""Line cleaning, personal data, repeats, near duplicates and tiling against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from belated.llm import line_cleaning, personal_data, repeated_text, signature_join, tiling
from belated.llm.slot_map import RarityMap

random.seed(7)
VOCABULARY = ["".join(random.choices("abcdefgh", k=random.randint(2, 6))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=words))


BASE = prose(60)
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, BASE), (5, "a" * 3000), (6, prose(4000))]
NEAR = [(10 + i, " ".join([*BASE.split()[:i], "other", *BASE.split()[i + 1:]])) for i in range(12)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows and near copies, with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in ODD + NEAR + [(40, BASE + " " + prose(30)), (41, prose(30) + "\n" + BASE)]]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, text_id int").repartition(3)


def collected(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def test_repeated_words_and_lines(spark, docs):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        return len(words), len(covered)

    more = spark.createDataFrame([(50, "a b c d e " * 9, "", 0), (51, "x\nx\n\ty z\n#$", "", 0)], docs.schema)
    docs = docs.unionByName(more)
    got = line_cleaning.judge_lines(docs).select("row.doc_id", "report.n_words", "report.n_repeat_words").collect()
    assert ordered(map(tuple, got)) == ordered((i, *expected(t)) for i, t in collected(docs))
    assert line_cleaning.keep_good_documents(docs).columns == docs.columns


def test_bad_lines_go_and_mostly_bad_documents_too(spark):
    good = "This is a plain sentence that says one thing or another, as such sentences do."
    rows = [(1, f"{good}\nHome | News | Sport | Contact | About\nA shorter line ends it."), (2, "Buy!! now!! cheap!! " * 9), (3, good)]
    kept = {r.doc_id: r.text for r in line_cleaning.keep_good_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: f"{good}\nA shorter line ends it.", 3: good}


def test_contexts_find_unseen_identifiers(spark):
    # Made-up numbers: ten in full form, and one without a country code after the same words.
    rows = [(i, f"{prose(5)} reach me: +1 (200) 555-01{i:02d} {prose(4)}") for i in range(10)]
    rows += [(20, "please reach me: (200) 555-0199 today"), (21, "in 2024 there were 12 of them"), (22, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == len(rows) and all(len(found[i].base) == 1 for i in range(10))
    assert [(s.kind, s.start, s.end) for s in found[20].added] == [("phone", 17, 31)]
    assert not found[21].added and not found[21].base
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[20] == "please reach me: <phone> today" and clean[21] == rows[11][1] and clean[22] is None


def test_ordinary_lines_stay(spark):
    good = ['"Yes," she said.', '"No!"', '"Really?!"', "Wait...", "(So he said.)", "return foo(x);", "});", "i++;",
            "if (a && b) {", "x == y", "x != y", "## Results", "**Note:**", "**Warning!**", "He left -- at last.",
            "Up by (50%).", "Save 50%!", "/** Adds. */", "std::vector<std::vector<int>> v;", "f(a, b[0]),",
            "The design in the hall is by a local artist.", "She read more than anyone else in her class.",
            "You can log in with the key that we sent you."]
    # Made-up noise and site furniture.
    bad = ["Buy!! now!!", "WHAT.!! EVER,!!", 'so"### it.*** goes&&&', "cheap%%% $$$", "win**** big****", "Read more...",
           "Click here to sign in", "© 2024 Acme Inc. All rights reserved.", "LOG IN", "Privacy Policy - Terms of Use",
           "Lorem ipsum dolor sit amet, consectetur adipiscing elit."]
    report = line_cleaning.judge_lines(spark.createDataFrame([("\n".join([*good, *bad]),), ("\n".join(good),)], "text string"))
    rows = report.select("report.clean_text", "report.kept").collect()
    assert [r.clean_text.split("\n") for r in rows] == [good, good] and rows[1].kept


def test_cards_beside_other_numbers_are_found(spark):
    # Made-up uses of well-known test card numbers.
    card, other = "4111 1111 1111 1111", "3782-822463-10005"
    texts = [f"pay with {card} 12/26 now", f"{card} 123", f"{card} 12-26", f"{card} 12.26", f"7 {card} 12 26",
             f"é {card} {card}", f"{other} 09/27", "4111111111111111 0927", f"{card}, 12/26",
             "4111 1111 1111 1112 12/26", "2019 2020 2021 2022 2023 2024 2025 2026", "1 2 3 4 5 6 7 8 9 10 11 12 13 14"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert [clean[i] for i in range(len(texts))] == [
        "pay with <card> 12/26 now", "<card> 123", "<card> 12-26", "<card> 12.26", "7 <card> 12 26",
        "é <card> <card>", "<card> 09/27", "<card> 0927", "<card>, 12/26", *texts[9:]]
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert not found[0].base and [(s.kind, s.start, s.end) for s in found[0].added] == [("card", 9, 28)]
    assert len(found[8].base) == 1 and not found[8].added


def test_pattern_matches(spark):
    text = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111 1111 1111, 4111 1111 1111 1112 +49 30 1234567 x@y"
    row = spark.createDataFrame([(text,)], "t string").select(personal_data.spans_text(
        personal_data.pattern_spans(F.col("t")))).first()
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in row[0].split(","))] == [
        "a@b.c", "_d@e.f", "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+49 30 1234567"]


@pytest.mark.parametrize("how", [repeated_text.Repeats(), repeated_text.Repeats(group=1)], ids=str)
def test_repeats_are_removed_byte_by_byte(docs, how):
    length = how.length
    rows = [(i if i is not None else -1, (t or "").encode()) for i, t in collected(docs)]
    first: dict[bytes, tuple] = {}
    for i, data in rows:
        for p in range(len(data) - length + 1):
            window = data[p:p + length]
            first[window] = min(first.get(window, (i, p)), (i, p))
    expected = []
    for i, data in rows:
        gone = {p + k for p in range(len(data) - length + 1) if first[data[p:p + length]] < (i, p) for k in range(length)}
        kept = bytes(b for p, b in enumerate(data) if p not in gone)
        expected.append((i, len(data), len(gone), hashlib.sha256(kept).hexdigest()))
    got = repeated_text.remove_repeats(docs, how).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()
    assert sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in got) == sorted(expected)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_phrases_below_the_length_share_no_side_of_an_anchor():
    # Made-up bytes: 50 texts with one phrase of 60 bytes, then the same with one of 100.
    random = np.random.default_rng(7)
    for size, shared in ((60, False), (100, True)):
        phrase = random.integers(0, 256, size).astype(np.uint8)
        texts = [np.concatenate((random.integers(0, 256, 200), phrase, random.integers(0, 256, 200))).astype(np.uint8)
                 for _ in range(50)]
        runs = [repeated_text.anchored_runs(text, 100) for text in texts]
        anchors, sides = (np.concatenate(found) for found in ([r.anchor for r in runs], [r.sides() for r in runs]))
        assert len(np.unique(anchors)) < len(anchors)
        assert (np.unique(sides, return_counts=True)[1].max() == 50) == shared
        assert shared or len(np.unique(sides)) == len(sides)


@pytest.mark.parametrize("how", [signature_join.Similarity(3, 90), signature_join.Similarity(5, 80),
                                 signature_join.Similarity(3, 80, block=4)], ids=str)
def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, how):
    rows = collected(docs)
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[k:k + how.shingle]) for k in range(max(1, len(words) - how.shingle + 1))} if words else set())
    label = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= how.percent * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    least = {g: min((rows[i][0] for i in range(len(rows)) if label[i] == g and rows[i][0] is not None), default=None)
             for g in set(label)}
    got = signature_join.near_duplicates(docs, how).select("doc_id", "n_shingles", "component_id").collect()
    assert ordered(map(tuple, got)) == ordered((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, label))
    kept = signature_join.keep_one_of_each(docs, how)
    assert kept.columns == docs.columns and kept.where(F.length("text") > 100).count() == len(
        {g for g, (_, t) in zip(label, rows) if len(t or "") > 100})


def test_reordered_benchmark_passages_are_caught(spark):
    item = prose(40).split()
    parts = [item[:12], item[12:27], item[27:]]
    moved = prose(20) + " " + " zz ".join(" ".join(p).upper() for p in (parts[2], parts[0], parts[1])) + " " + prose(9)
    texts = spark.createDataFrame([(1, moved), (2, prose(200)), (3, " ".join(item[:12])), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = tiling.find_leaks(texts, items).collect()
    assert [(r.doc_id, r.item_id, r.tiles, r.coverage) for r in found] == [(1, 7, 3, 1.0)]
    assert {r.doc_id for r in tiling.drop_leaking(texts, items).collect()} == {2, 3, 4, 5}
    assert tiling.find_leaks(texts, items.limit(0)).count() == 0


def test_unrelated_texts_share_no_slices(spark):
    """Also if each holds a passage that all others hold too."""
    words, passage = [f"w{i}" for i in range(5000)], prose(40)
    texts = [(i, f"{passage if i % 2 else ''} {' '.join(random.choices(words, k=250))}") for i in range(4000)]
    signed = signature_join.signed_documents(spark.createDataFrame(texts, "doc_id long, text string"),
                                             signature_join.Similarity())
    keys = signed.select("set_id", F.explode("keys").alias("key"))
    assert keys.groupBy("key").agg(F.count_distinct("set_id").alias("sets")).where("sets > 1").count() == 0


def test_rarity_never_falls_short(spark):
    hashes = np.repeat(np.random.default_rng(1).integers(0, 1 << 63, 50).astype(np.uint64), np.arange(1, 51) ** 2)
    rows = spark.createDataFrame([(int(h),) for h in hashes], "hash long").repartition(5)
    rarity = RarityMap(rows, lambda batch: [batch.hash.to_numpy().astype(np.uint64)], bits=20)
    kinds, counts = np.unique(hashes, return_counts=True)
    assert rarity.levels(kinds).tolist() == np.searchsorted([2, 16, 256], counts, side="right").tolist()


def test_secrets_are_redacted(spark):
    # The credentials are made up for the test.
    texts = ['set token = "04db11aa04db11aa04db11aa" here', "API_KEY: 'zz9-plural-z-alpha' and a@b.org", 'password="4111111111111111"',
             "the token = of esteem", "time: 12:30, ratio=0.5", 'secret = "short1"', None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()] == [
        'set token = "<secret>" here', "API_KEY: '<secret>' and <email>", 'password="<secret>"', *texts[3:]]
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[0].added] == [("secret", 13, 37)] and not found[0].base
    assert [tuple(s) for s in found[2].base] == [("card", 10, 26)]
