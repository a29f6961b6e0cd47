"""The text queries and the corpus pipeline on tables with odd rows, clashing column names and no rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from belated.llm import queries
from tests.helpers import assert_same_rows, spark_rows

#: Names that steps inside the operators use themselves.
CLASHING = ("anchor", "blocks", "component_id", "count", "data", "end", "hash", "ids", "item_id", "key", "kind", "label",
            "length", "line", "n", "place", "position", "root", "row", "score", "set_id", "shingles", "spans", "start",
            "term", "text_id", "token", "value", "words")
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LEAK = "The seventh lighthouse keeper counted forty lanterns before the winter storm reached the northern harbour wall."


def _prose(sentences: int) -> str:
    """Made-up sentences of twelve words, one a line, that hardly repeat any phrase."""
    chance = random.Random(sentences)
    parts = ("ba", "den", "fi", "gor", "hul", "ka", "lim", "mo", "ner", "pu", "ras", "sil", "to", "ven", "wi", "zar")
    words = ["".join(chance.choices(parts, k=3)) for _ in range(12 * sentences)]
    return "\n".join(" ".join(words[i:i + 12]).capitalize() + "." for i in range(0, len(words), 12))


def _document_rows() -> list[tuple]:
    prose = _prose(12)
    texts = [prose, prose, prose[:-1] + " indeed.", None, "", " \n\t ", "word", "é中\U0001F600 " * 40, _prose(5000), LEAK,
             "Write to made.up@example.org about the garden, the gate, the old fence and the two apple trees."]
    return [(i, text, None if i % 3 else "en", None if i % 4 else "web", None if text is None else len(text))
            for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders of tables: ``plain``, ``clashing`` with more columns, and ``empty``."""
    docs = spark.createDataFrame(_document_rows(), DOCUMENTS).coalesce(2)
    benchmark = spark.createDataFrame([(1, LEAK), (2, None), (3, "")], "item_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(11)] + [(0, None, None)], "doc_id bigint, quality int, toxic int")
    root = tmp_path_factory.mktemp("odd")
    for name in ("plain", "clashing", "empty"):
        for table, rows in (("documents", docs), ("benchmark", benchmark), ("labels", labels)):
            if name == "clashing" and table == "documents":
                rows = rows.selectExpr("*", *(f"'x' AS `{column}`" for column in CLASHING))
            (rows.limit(0) if name == "empty" else rows).write.parquet(str(root / name / f"{table}.parquet"))
    return root


QUERIES = [queries.text_without_repeats, queries.personal_data_spans, queries.language_model_scores, queries.benchmark_leaks,
           queries.line_quality, queries.near_duplicate_components, queries.packed_documents, queries.toxicity_scores]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_other_columns_change_nothing_and_no_rows_give_none(spark, tables, query):
    plain = query(spark, str(tables / "plain"))
    rows = spark_rows(plain)
    if query not in (queries.benchmark_leaks, queries.packed_documents):
        assert sorted(row[0] for row in rows) == list(range(11))
    clashing = query(spark, str(tables / "clashing"))
    assert clashing.columns == plain.columns
    assert_same_rows(spark_rows(clashing), rows)
    empty = query(spark, str(tables / "empty"))
    assert empty.columns == plain.columns and empty.count() == 0


def test_the_pipeline_keeps_clean_documents_of_odd_tables(spark, tables):
    packed = corpus_pipeline.run(spark, str(tables / "plain"))
    kept = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    # One of three near copies stays; the benchmark passage and texts without ten words go.
    assert {0, 8, 10} <= kept and not kept & {1, 2, 3, 4, 5, 6, 9}
    assert corpus_pipeline.run(spark, str(tables / "empty")).count() == 0
