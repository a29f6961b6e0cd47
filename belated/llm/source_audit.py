"""How much the sources of a language differ in the words they use.

Every source, and the language as a whole, gives each term a share in parts per billion. Two sources diverge by the
squared difference of those shares over their sum, added up over all terms.

The comparison is a cube: source by source by term. It is cut along all three axes into cells of bounded size. One
task owns a cell: it gets the shares of two blocks of sources for one block of terms, compares all pairs of them, and
the partial sums of a pair are then added along the terms. All arithmetic is on whole numbers, so sums come out the
same however the cube is cut.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from belated.llm.common import stored

#: Maps bytes of UTF-8 to those of terms: letters in lower case, whole characters beyond ASCII, else a space.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Distinct terms of sources that a task holds before it sends them on.
_HELD = 400_000


@dataclass(frozen=True)
class Audit:
    """Terms count if at least ``min_docs`` documents of their language hold them; ``top`` ones are listed per source.

    A cell of the cube holds about ``sources`` sources on each side and ``terms`` terms.
    """

    min_docs: int = 10
    top: int = 10
    sources: int = 16
    terms: int = 8192


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, how often it occurs (``n``) and in how many documents (``docs``).

    Every language and source that occurs also has a row with the term '', which stands for the source itself.
    """
    schema = "lang string, source string, term string, n bigint, docs bigint"

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (language, origin), (uses, holders) in found.items():
            terms = pa.array([b"", *uses], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(language, len(terms)), "source": pa.repeat(origin, len(terms)), "term": terms,
                "n": pa.array([0, *uses.values()], pa.int64()),
                "docs": pa.array([0, *map(holders.__getitem__, uses)], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for language, origin, body in zip(batch["lang"], batch["source"], batch["text"]):
                uses, holders = found[language.as_py(), origin.as_py()]
                terms = body.as_buffer().to_pybytes().translate(_TERM_BYTES).split()
                uses.update(terms)
                holders.update(set(terms))
            if sum(len(uses) for uses, _ in found.values()) > _HELD:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    plain = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n)
                          for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    parts = plain.mapInArrow(count, schema)
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """Parts per billion, smoothed by two uses of each term, and one more so that no share is 0."""
    return F.expr(f"1 + CAST(1000000000 AS DECIMAL(10, 0)) * ({count} + 2) DIV ({total} + 2 * n_terms)")


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_shares(counts: DataFrame, how: Audit) -> DataFrame:
    """The kept terms of every source: ``share``, ``lang_share``, ``rest_share`` (of terms it lacks) and ``n_terms``.

    The row with the term '' is there for sources without any kept term too.
    """
    over = Window.partitionBy("lang", "term")  # at most one row for each source
    kept = stored(
        counts.select("lang", "source", "term", "n", F.sum("docs").over(over).alias("lang_docs"),
                      F.sum("n").over(over).alias("lang_n"), F.min("source").over(over).alias("first"))
        .where((F.col("lang_docs") >= how.min_docs) | (F.col("term") == "")).drop("lang_docs"), "kept-terms")
    is_first = (F.col("first") == F.col("source")) & (F.col("term") != "")
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(is_first).alias("firsts"))
    langs = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("firsts").alias("n_terms"),
                                        F.count("*").alias("n_sources"))
    sizes = sources.drop("firsts").join(langs, "lang")
    return kept.join(sizes, ["lang", "source"]).select(
        "lang", "source", "term", "n_terms", "n_sources", F.when(F.col("n") > 0, _share("n", "total")).alias("share"),
        F.when(F.col("n") > 0, _share("lang_n", "lang_total")).alias("lang_share"),
        F.when(F.col("n_terms") > 0, _share("0", "total")).otherwise(1).alias("rest_share"))


def _compare_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences of all pairs between the two blocks of sources, over the cell's terms.

    ``covered`` says how many terms they include; the others occur in none of these sources.
    """
    sources, first = np.unique(cell.source, return_index=True)
    row = np.searchsorted(sources, cell.source.to_numpy())
    terms, column = np.unique(cell.term.to_numpy()[used := (cell.term != "").to_numpy()], return_inverse=True)
    shares = np.repeat(cell.rest_share.to_numpy()[first][:, None], len(terms), axis=1)
    shares[row[used], column] = cell.share.to_numpy()[used]
    block, within = cell.block.to_numpy()[first], cell.block.iloc[0] == cell.other.iloc[0]
    found = []
    for a in range(len(sources)):
        others = np.flatnonzero(np.arange(len(sources)) != a if within else block != block[a])
        apart = shares[others] - shares[a]
        value = (apart * apart // (shares[others] + shares[a])).sum(axis=1)
        found.append(pd.DataFrame({"source": sources[a], "item": sources[others], "value": value,
                                   "covered": len(terms)}))
    return pd.concat(found).assign(lang=cell.lang.iloc[0])


def pair_divergences(shares: DataFrame, how: Audit) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, their divergence."""
    blocks, slices = F.ceil(F.col("n_sources") / how.sources), F.ceil(F.col("n_terms") / how.terms)
    block = F.pmod(F.xxhash64("source"), F.col("blocks"))
    # A source meets every slice of the terms, also those of which it uses none.
    own = F.when(F.col("term") == "", F.sequence(F.lit(0), F.greatest("slices", F.lit(1)) - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("term"), F.col("slices"))))
    placed = (shares.withColumn("blocks", blocks).withColumn("slices", slices)
              .select("lang", "source", "term", F.coalesce("share", F.lit(0)).alias("share"), "rest_share",
                      block.alias("block"), "blocks", F.explode(own).alias("slice"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    cells = placed.groupBy("lang", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "slice")
    parts = cells.applyInPandas(_compare_cell, "lang string, source string, item string, value bigint, covered bigint")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("covered").alias("covered"))
    rest = shares.where("term = ''").select("lang", "source", "rest_share", "n_terms")
    other = rest.select("lang", F.col("source").alias("item"), F.col("rest_share").alias("other_share"))
    missing = (F.col("n_terms") - F.col("covered")) * _divergence(F.col("rest_share"), F.col("other_share"))
    return (sums.join(rest, ["lang", "source"]).join(other, ["lang", "item"])
            .select("lang", "source", "item", (F.col("value") + missing).alias("value")))


def audit_sources(docs: DataFrame, how: Audit = Audit(), lang: str = "lang", source: str = "source", text: str = "text"
                  ) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, then by item).

    Part ``pair`` gives the divergence from each other source of the language. Part ``term`` gives the terms that the
    source uses more than its language does, and how much each adds to the divergence between the two.

    A null language, source or text counts as ''. Sources without terms are compared too; all have a divergence of 0
    in a language that keeps no term. Repeated rows count as often as they occur, an empty table gives no rows, and
    other columns are ignored.
    """
    shares = stored(term_shares(stored(term_counts(docs, lang, source, text), "term-counts"), how), "term-shares")
    pairs = pair_divergences(shares, how).withColumn("part", F.lit("pair"))
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), _divergence(F.col("share"), F.col("lang_share")).alias("value"),
        F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked[0].select(columns).unionByName(ranked[1].where(F.col("rank") <= how.top).select(columns))
