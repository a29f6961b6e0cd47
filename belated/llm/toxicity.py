"""Toxicity from character n-grams: a linear classifier on naive Bayes log-count ratios.

Each hashed n-gram present in a text is a feature whose value is the log ratio of its document frequencies in
toxic and other texts. A logistic regression on these values is fitted to a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belated.llm.common import real_id, whole_id

_BITS = 20
_ORDERS = (3, 4, 5, 6)


@dataclass(frozen=True)
class Training:
    """Bounds and settings of the fit.

    At most ``sample`` labelled texts are used, picked by a hash of their id; ``features`` n-gram buckets with
    the clearest difference between the classes are kept, each seen in ``support`` toxic or other texts at least.
    """

    sample: int = 20_000
    features: int = 4096
    support: int = 3
    penalty: float = 1e-4
    steps: int = 400


@dataclass(frozen=True)
class Model:
    """Weight of each n-gram bucket, and the score of a text without any of them, as log odds."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << _BITS, np.float32)
        table[self.buckets] = self.weights
        return table


def gram_buckets(text: str) -> np.ndarray:
    """The bucket of every character n-gram of a text, lower-cased and padded with a space at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    rolled, found = codes.copy(), []
    for order in range(2, max(_ORDERS) + 1):
        if len(codes) < order:
            break
        rolled = rolled[:-1] * np.uint32(0x01000193) + codes[order - 1:]
        if order in _ORDERS:
            found.append((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - _BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts of this task each bucket occurs."""
    seen = np.zeros((2, 1 << _BITS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch.text, batch.toxic):
            seen[int(toxic), np.unique(gram_buckets(text))] += 1
    found = np.flatnonzero(seen.any(axis=0))
    yield pd.DataFrame({"bucket": found, "other": seen[0, found], "toxic": seen[1, found]})


def _fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, toxic: np.ndarray, how: Training
         ) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse features by gradient steps with running moments."""
    rate = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    weights = np.zeros(len(values) + 1)
    weights[-1] = np.log(rate / (1 - rate))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    own = values[columns]
    for step in range(1, how.steps + 1):
        odds = np.bincount(rows, own * weights[columns], len(toxic)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) / len(toxic)
        slope = np.append(np.bincount(columns, own * error[rows], len(values)) + how.penalty * weights[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1] * values, float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> Model:
    """Fit a model to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic); other columns are ignored.

    A document labelled more than once counts as toxic if any label says so; null labels, ids and texts are left
    out. Without texts of both classes, the model gives every text the same low score.
    """
    marked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    # At most how.sample ids and flags, so this side is always small enough to send to every task.
    picked = F.broadcast(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.sample))
    texts = (docs.select("doc_id", "text").where("text IS NOT NULL").join(picked, "doc_id")
             .select("text", "toxic").repartition(8).persist())
    sizes = {int(r.toxic): r["count"] for r in texts.groupBy("toxic").count().collect()}
    other, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not other or not toxic:
        texts.unpersist()
        return Model(np.empty(0, np.int64), np.empty(0), -4.0)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    best = (texts.mapInPandas(_frequencies, "bucket bigint, other bigint, toxic bigint").groupBy("bucket")
            .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
            .where(F.greatest("other", "toxic") >= how.support)
            .select("bucket", ratio.alias("ratio"), F.abs(ratio / error).alias("clear"))
            .orderBy(F.desc("clear"), "bucket").limit(how.features).toPandas().sort_values("bucket"))
    buckets = best.bucket.to_numpy()

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = np.full(1 << _BITS, -1, np.int32)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            hits = [np.unique(place[gram_buckets(t)]) for t in batch.text]
            yield pd.DataFrame({"hits": [h[h >= 0] for h in hits], "toxic": batch.toxic})

    rows = texts.mapInPandas(present, "hits array<int>, toxic int").toPandas()
    texts.unpersist()
    lengths = rows.hits.map(len).to_numpy()
    weights, bias = _fit(np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows.hits.to_list()).astype(np.int64),
                         best.ratio.to_numpy(), rows.toxic.to_numpy(), how)
    return Model(buckets, weights, bias)


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``docs``; a null text counts as empty."""

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = model.table()
        for batch in batches:
            odds = np.full(len(batch), model.bias)
            for i, body in enumerate(batch.text):
                found = gram_buckets(body)
                odds[i] += table[np.unique(found[table[found] != 0])].sum()
            yield pd.DataFrame({"doc_id": batch.doc_id,
                                "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))})

    texts = docs.select(whole_id(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInPandas(rate, "doc_id bigint, score double").withColumn("doc_id", real_id("doc_id"))
