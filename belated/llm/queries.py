"""The text operators applied to whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.llm import (count_filter, line_cleaning, merge_counts, packing, personal_data, repeated_text,
                         signature_join, source_audit, tiling, toxicity, warc, zone_clusters)
from belated.llm.common import read_table
from belated.llm.host_trust import Rule, judge_urls


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line-first cleaning keeps it."""
    docs = read_table(spark, tables_dir, "documents")
    judged = line_cleaning.judge_lines(docs)
    return judged.select(F.col("row.doc_id").alias("doc_id"), *(
        F.col(f"report.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                "n_repeat_words", "base_failed", "kept", "lost")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    every = personal_data.by_kind(F.array_sort(F.concat("base", "added")))
    return found.select(
        "doc_id", *(F.size(personal_data.of_kind(F.col("base"), kind)).cast("bigint").alias(f"n_{kind}")
                    for kind in personal_data.KINDS),
        F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.spans_text(every).alias("spans"), F.size("added").cast("bigint").alias("n_added"))


#: Url rules of the page screening: hosts with a path prefix, which also cover subdomains.
URL_RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
             Rule("allow", "com/fr/"), Rule("block", "com/de/"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed: by the longest fitting rule, else by its host's links."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from WARC archives, equal payloads stored once."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labelled documents outside the held-out quarter."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 90 percent of their three-word shingles."""
    how = signature_join.Similarity(shingle=3, percent=90)
    return signature_join.near_duplicates(read_table(spark, tables_dir, "documents"), how).select(
        "doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents repeat in good part, with how much of each."""
    return tiling.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
                             ).drop("text_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under a model of all documents outside the held-out tenth."""
    docs = read_table(spark, tables_dir, "documents")

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))

    scores = count_filter.score_texts(docs, docs.where(~held_out(docs.doc_id)))
    return scores.select("doc_id", held_out(scores.doc_id).alias("held_out"), *scores.columns[1:])


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without stretches of 100 bytes or more that stand earlier."""
    return repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"))


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_audit.audit_sources(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document takes, and whether it is longer than a context of 4096."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = merge_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
    return counted.select(F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_tokens", "over_limit")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding among 16, and how tight the clusters are."""
    return zone_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
