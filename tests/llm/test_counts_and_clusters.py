"""Token counts, centroid clusters and the audit of sources against plain calculations on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from belated.llm import merge_counts, queries, source_audit, zone_clusters
from belated.llm.common import read_table


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_merge_counts_equal_the_tokenizer_on_odd_characters(model_file):
    rng = random.Random(5)
    letters = "  \n\t▁<s>/unkabcthe éñ梦😀 \xa0'xéA0"
    texts = ["", " ", "▁", "<s>x</s>", "a" * 3000, "ab " * 2000, "\n" * 50,
             *("".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(5000))]
    counter = merge_counts.MergeCounter(model_file)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [counter.count(t) for t in texts] == [len(ids) for ids in library.encode(texts)]


def test_token_counts_of_documents(spark, odd, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = read_table(spark, odd, "documents").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in docs:
        tokens = len(library.encode(text or ""))
        expected.append((doc_id, len((text or "").encode()), tokens, tokens > 4096))
    got = queries.token_counts(spark, odd)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_token_counts_with_clashing_columns_and_no_rows(spark, model_file):
    docs = spark.createDataFrame([(1, "a b", 7, "x")], "n_tokens int, text string, row int, n_bytes string")
    found = merge_counts.count_tokens(docs, model_file, limit=1)
    assert found.select("row.*").columns == docs.columns
    assert found.select("n_bytes", "n_tokens", "over_limit").first() == (3, 2, True)
    assert merge_counts.count_tokens(docs.limit(0), model_file).count() == 0


def _clusters(rows, how):
    """Plain clustering of (id, vector) rows by the same rules."""
    kept = [(i, [int(np.floor(float(x) * how.scale)) for x in v]) for i, v in rows
            if v is not None and len(v) == how.dims and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{how.seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:how.k]]

    def assign():
        away = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [min((d, n) for n, d in enumerate(row)) for row in away]

    for _ in range(how.rounds):
        own = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, m) in zip(kept, own) if m == n]
            if members:
                centroids[n] = [sum(parts) // len(members) for parts in zip(*members)]
    own = assign()
    sums = Counter()
    for distance, n in own:
        sums[n] += distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, sums[n], sum(sums.values()), names[n]) for (i, _), (d, n) in zip(kept, own))


def test_clusters_of_embeddings(spark, odd):
    rows = read_table(spark, odd, "embeddings").select("vec_id", "embedding").collect()
    got = queries.embedding_clusters(spark, odd)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == _clusters(rows, zone_clusters.Clustering())


def test_clusters_with_ties_and_unusable_vectors(spark):
    rng = random.Random(2)
    how = zone_clusters.Clustering(k=5, rounds=4, dims=3, scale=2, seed=9, block=4)
    rows = [(i, [float(rng.randint(-2, 2)) for _ in range(3)]) for i in range(150)] + [(i, [0.5, 0.5, 0.5]) for i in range(200, 400)]
    bad = [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]), (904, [float("inf")] * 3),
           (905, [1.0] * 4), (906, [1e30, 0.0, 0.0])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    assert sorted(map(tuple, zone_clusters.cluster_vectors(table, how).collect())) == _clusters(rows, how)
    few = table.where("vec_id IN (1, 2)")
    assert zone_clusters.cluster_vectors(few, how).agg(F.sum("distance"), F.count("*")).first() == (0, 2)
    assert zone_clusters.cluster_vectors(table.where("vec_id >= 900"), how).count() == 0
    unnamed = zone_clusters.cluster_vectors(few.withColumn("vec_id", F.lit(None).cast("long")), how)
    assert [r.vec_id for r in unnamed.collect()] == [None, None]


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = zone_clusters.curve_keys(cells, 3)
    path = cells[np.lexsort(keys.T[::-1])]
    assert len(np.unique(keys, axis=0)) == 512
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_exclude_only_farther_centroids():
    rng = np.random.default_rng(4)
    groups = rng.integers(-1000, 1000, (12, 8))
    spared = 0
    for group in groups:
        vectors = group + rng.integers(-20, 20, (50, 8))
        kept = zone_clusters.candidates(vectors.min(axis=0), vectors.max(axis=0), groups)
        best, _ = zone_clusters.nearest(vectors, groups)
        assert set(best) <= set(kept)
        spared += len(groups) - len(kept)
    assert spared > 100  # of 132 needless comparisons


def _audit(rows, how):
    """The same report by plain loops over (lang, source, text) rows."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = []
    for lang in holders:
        kept = sorted(t for t, n in holders[lang].items() if n >= how.min_docs)
        groups = {s: uses for (own, s), uses in counts.items() if own == lang}

        def shares(uses):
            total = sum(uses[t] for t in kept)
            return [1 + 10**9 * (uses[t] + 2) // (total + 2 * len(kept)) for t in kept]

        share = {s: shares(uses) for s, uses in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source, own in share.items():
            pairs = [(-sum((p - q)**2 // (p + q) for p, q in zip(own, other)), item.encode())
                     for item, other in share.items() if item != source]
            terms = [(-((p - q)**2 // (p + q)), t.encode()) for t, p, q in zip(kept, own, whole)
                     if groups[source][t] and p > q]
            found += [(lang, source, part, item.decode(), -value, rank) for part, values, most in
                      (("pair", pairs, None), ("term", terms, how.top))
                      for rank, (value, item) in enumerate(sorted(values)[:most], 1)]
    return sorted(found)


def test_source_audit_of_documents(spark, odd):
    rows = read_table(spark, odd, "documents").select("lang", "source", "text").collect()
    got = queries.source_divergences(spark, odd)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _audit(rows, source_audit.Audit())


def test_source_audit_in_many_cells(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["en", "EN", None]), f"s{rng.randint(0, 9)}", " ".join(rng.choices("Ab aB é É 9 c-d e".split(), k=5)))
            for _ in range(300)]
    rows += [("en", "silent", "123"), ("en", "bare", None), ("xx", None, "rare"), ("xx", "b", ""), (None, None, None)]
    how = source_audit.Audit(min_docs=3, top=2, sources=3, terms=2)
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1))
    assert sorted(map(tuple, source_audit.audit_sources(docs, how).collect())) == _audit(rows, how)
    assert source_audit.audit_sources(docs.limit(0), how).count() == 0
