"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

An n-gram seen ``c`` times is entered once for each step of the logarithm of ``c``; probing it with rising step
numbers until one is missing gives the count back, rounded down to its step. The filter grows with the n-grams.
While it is small enough it is sent to every task. Beyond that its slices stay spread over tasks: every task knows
what the filter says about the most frequent n-grams, and the others are sent to their slices. Scores are the same
either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.llm.common import real_id, stored, whole_id
from belated.llm.shingles import WordHashes, hashed_words, mix

_END = b""
#: Log2 of the bits in a slice. The filter is put together from slices, and an n-gram's bits all lie in one.
_SLICE_BITS = 18
_SLICE_BYTES = 1 << (_SLICE_BITS - 3)
_CHUNK_CHARS = 2 << 20


@dataclass(frozen=True)
class FilterModel:
    """``order``-grams in a filter with ``probes`` bits per entry and ``room`` bits for each on average at least. No
    task gets more than ``most_bytes`` of it. Counts rise by factors of two. A word's probability is ``trust`` parts its share
    after the words before it and the rest its share at one word less. The ``common`` most frequent tokens have
    their exact counts in every task; the counts of others are joined."""

    order: int = 2
    most_bytes: int = 128 << 20
    probes: int = 4
    room: int = 8
    trust: float = 0.7
    common: int = 200_000


def _ends(tokens: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([len(t) for t in tokens])


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parts of the batches with about 2 million characters at most, or one text."""
    for batch in batches:
        sizes = batch.text.str.len().to_numpy()
        group = (np.cumsum(sizes) - sizes) // _CHUNK_CHARS
        for _, part in batch.groupby(group, sort=False):
            yield part


def _token_arrays(texts: pd.Series, end: np.uint64) -> list[np.ndarray]:
    return [np.append(words, end) for words in hashed_words(texts)]


def _grams(tokens: list[np.ndarray], order: int, end: np.uint64) -> list[np.ndarray]:
    """For each order, the hash of the n-gram that ends at each token; texts are preceded by end tokens."""
    flat, starts = np.concatenate(tokens), np.concatenate(([0], _ends(tokens)[:-1]))
    place = np.arange(len(flat)) - np.repeat(starts, [len(t) for t in tokens])
    grams, found = flat, [flat]
    for back in range(1, order):
        before = np.roll(flat, back)
        before[place < back] = end
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + before)
        found.append(grams)
    return found


def _slice_of(grams: np.ndarray, slices: int) -> np.ndarray:
    return (grams >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)


def _positions(grams: np.ndarray, step: int | np.ndarray, slices: int, how: FilterModel) -> np.ndarray:
    """The bits of each n-gram's entry for one step, or for a step of its own, as (probe, n-gram)."""
    seeds = np.arange(how.probes, dtype=np.uint64)[:, None] + np.asarray(how.probes * step, np.uint64)
    places = mix(grams[None] + seeds * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - _SLICE_BITS)
    return (_slice_of(grams, slices) << np.uint64(_SLICE_BITS)) + places


def stored_steps(grams: np.ndarray, bits: np.ndarray, how: FilterModel) -> np.ndarray:
    """How many steps the filter holds for each n-gram: 0 if none, else one more than the log of its count."""
    steps, alive, step = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
    while len(alive) and step < 48:
        at = _positions(grams[alive], step, len(bits) // _SLICE_BYTES, how)
        held = (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)
        alive = alive[held]
        steps[alive] += 1
        step += 1
    return steps


def count_grams(docs: DataFrame, how: FilterModel, text: str = "text") -> DataFrame:
    """``size``, ``gram`` and ``count`` of every n-gram of ``docs`` up to the model's order, by hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = WordHashes()([_END])[0]
        for part in _chunks(batches):
            for size, grams in enumerate(_grams(_token_arrays(part.text, end), how.order, end), 1):
                kinds, counts = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"size": np.int32(size), "gram": kinds.view(np.int64), "count": counts})

    return (docs.select(F.coalesce(text, F.lit("")).alias("text"))
            .mapInPandas(count, "size int, gram bigint, count bigint")
            .groupBy("size", "gram").agg(F.sum("count").alias("count")))


def _step() -> Column:
    return F.floor(F.log2("count")).cast("int")


def _own_slice(slices: int) -> Column:
    return F.shiftright(F.shiftrightunsigned("gram", 32) * slices, 32).cast("int")


def build_filter(counts: DataFrame, slices: int, how: FilterModel) -> DataFrame:
    """The filter's slices ``n`` with their ``bits``, for ``counts`` (size, gram, count); slices without entries are missing.

    Each slice is put together in one streaming task.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, parts = np.full(slices, -1), np.zeros((0, _SLICE_BYTES), np.uint8)
        for batch in batches:
            grams, entries = batch.gram.to_numpy().view(np.uint64), batch.step.to_numpy().astype(np.int64) + 1
            own = np.unique(_slice_of(grams, slices)).astype(np.int64)
            new = own[place[own] < 0]
            place[new] = len(parts) + np.arange(len(new))
            parts = np.concatenate([parts, np.zeros((len(new), _SLICE_BYTES), np.uint8)]) if len(new) else parts
            steps = np.arange(entries.sum()) - np.repeat(np.cumsum(entries) - entries, entries)
            at = _positions(np.repeat(grams, entries), steps, slices, how).ravel().astype(np.int64)
            where, bit = place[at >> _SLICE_BITS] * _SLICE_BYTES + (at >> 3) % _SLICE_BYTES, at & 7
            # One bit of the bytes at a time, so that entries which share a byte don't undo each other.
            for n in range(8):
                parts.reshape(-1)[where[bit == n]] |= np.uint8(1 << n)
        held = np.flatnonzero(place >= 0)
        yield pd.DataFrame({"n": held, "bits": [parts[k].tobytes() for k in place[held]]})

    return (counts.select("gram", _step().alias("step"))
            .repartition(_own_slice(slices)).mapInPandas(fill, "n int, bits binary"))


def read_slices(grams: DataFrame, made: DataFrame, slices: int, how: FilterModel) -> DataFrame:
    """What the filter says about the different ``grams``, each read where its slice is: one row for each slice ``n``.

    ``grams`` holds the slice's n-grams in order as unsigned 64-bit numbers, ``held`` their steps as bytes.
    """

    def read(own: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return pd.DataFrame({"n": [], "grams": [], "held": []})
        asked = np.sort(own.gram.to_numpy().view(np.uint64))
        steps = np.zeros(len(asked)) if part.empty else stored_steps(asked, np.frombuffer(part.bits[0], np.uint8), how)
        return pd.DataFrame({"n": own.n[:1], "grams": [asked.tobytes()], "held": [steps.astype(np.int8).tobytes()]})

    return (grams.select("gram", _own_slice(slices).alias("n")).groupBy("n").cogroup(made.groupBy("n"))
            .applyInPandas(read, "n int, grams binary, held binary"))


@dataclass(frozen=True)
class WholeFilter:
    """All slices of a filter."""

    bits: np.ndarray
    how: FilterModel
    complete = True

    def steps(self, grams: np.ndarray) -> np.ndarray:
        return stored_steps(grams, self.bits, self.how)


@dataclass(frozen=True)
class FrequentGrams:
    """What a filter says about the most frequent n-grams, in order of their hashes; 0 for any other."""

    grams: np.ndarray
    held: np.ndarray
    complete = False

    @classmethod
    def gathered(cls, read: DataFrame) -> FrequentGrams:
        """From stored rows of :func:`read_slices`. They come one partition at a time, each to its place."""
        sizes = sorted(tuple(r) for r in read.select("n", F.octet_length("held")).collect())
        ends = dict(zip((n for n, _ in sizes), np.cumsum([size for _, size in sizes]).tolist()))
        total = sum(size for _, size in sizes)
        grams, held = np.empty(total, np.uint64), np.empty(total, np.int8)
        for row in read.toLocalIterator():
            own = slice(ends[row.n] - len(row.held), ends[row.n])
            grams[own], held[own] = np.frombuffer(row.grams, np.uint64), np.frombuffer(row.held, np.int8)
        return cls(grams, held)

    def steps(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.grams):
            return np.zeros(len(grams), np.int64)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, self.held[at], 0).astype(np.int64)


def for_every_task(counts: DataFrame, how: FilterModel) -> tuple[WholeFilter | FrequentGrams, DataFrame, int]:
    """What every task gets of the filter for ``counts``, the filter's slices, and their number."""
    kinds = {r.step: r.grams for r in counts.groupBy(_step().alias("step")).agg(F.count("*").alias("grams")).collect()}
    slices = max(1, -(-sum((s + 1) * n for s, n in kinds.items()) * how.room >> _SLICE_BITS))
    made = build_filter(counts, slices, how)
    if slices * _SLICE_BYTES <= how.most_bytes:
        whole = np.zeros(slices * _SLICE_BYTES, np.uint8)
        for part in made.collect():
            whole[part.n * _SLICE_BYTES:(part.n + 1) * _SLICE_BYTES] = np.frombuffer(part.bits, np.uint8)
        return WholeFilter(whole, how), made, slices
    made = stored(made, "filter-slices")
    # A hash and its steps take 9 bytes.
    lowest, size = max(kinds, default=0) + 1, 0
    while lowest > 0 and size + 9 * kinds.get(lowest - 1, 0) <= how.most_bytes:
        lowest -= 1
        size += 9 * kinds.get(lowest, 0)
    known = stored(read_slices(counts.where(_step() >= lowest), made, slices, how), "frequent-n-grams")
    return FrequentGrams.gathered(known), made, slices


def _middle(steps: np.ndarray) -> np.ndarray:
    """The expected count of what was entered with so many steps."""
    return np.where(steps > 0, np.where(steps == 1, 1.0, 0.75 * 2.0 ** steps), 0.0)


def _log_chances(own: list[np.ndarray], before: list[np.ndarray], whole: float, how: FilterModel) -> np.ndarray:
    """The log10 probability of each token, by the counts of the n-grams that end at it and of those before it."""
    chance = (own[0] + 0.1) / whole
    for longer, context in zip(own[1:], before):
        share = np.minimum(longer / np.maximum(context, 1), 1)
        chance = np.where(context > 0, how.trust * share + (1 - how.trust) * chance, chance)
    return np.log10(chance)


def _shifted(values: np.ndarray, starts: np.ndarray, first: float | np.uint64) -> np.ndarray:
    """The value of the token before each one; ``first`` at the start of a text."""
    moved = np.roll(values, 1)
    moved[starts] = first
    return moved


def _with_rare_grams(scored: DataFrame, made: DataFrame, slices: int, whole: float, how: FilterModel) -> DataFrame:
    """``scored`` with the tokens added for which some n-gram has to be read from its slice.

    ``asked`` holds the n-grams to be read, in order. ``unsure`` stands for the n-grams that end at each such token, then
    those before it: a number is the place of one in ``asked``, or its steps below zero where those are known.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grams, held in zip(batch.grams, batch.held):
                yield pd.DataFrame({"gram": np.frombuffer(grams, np.int64), "steps": np.frombuffer(held, np.int8)})

    asked = scored.select("row", F.explode("asked").alias("gram"))
    read = read_slices(asked.select("gram").distinct(), made, slices, how).mapInPandas(unpack, "gram bigint, steps tinyint")
    found = asked.join(read, "gram").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("gram", "steps"))).alias("found")).select("row", F.col("found.steps").alias("steps"))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            more = []
            for unsure, steps in zip(batch.unsure, batch.steps):
                known = np.where(unsure < 0, -unsure, steps[np.maximum(unsure, 0)]).astype(np.int64)
                counts = list(_middle(known).reshape(-1, 2 * how.order - 1).T)
                more.append(_log_chances(counts[:how.order], counts[how.order:], whole, how).sum())
            yield batch[["row"]].assign(more=more)

    rest = (scored.where(F.size("unsure") > 0).select("row", "unsure").join(found, "row")
            .mapInPandas(finish, "row bigint, more double"))
    return stored(scored.drop("unsure", "asked").join(rest, "row", "left")
                  .withColumn("score", F.col("score") + F.coalesce("more", F.lit(0.0))).drop("more"), "scored-texts")


def score_texts(docs: DataFrame, training: DataFrame, how: FilterModel = FilterModel(), doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` under a model of ``training`` (both with ``text``).

    Columns: ``doc_id``; ``n_tokens`` with the end of the text; ``n_known``, those seen in training;
    ``train_tokens``; ``base_score``, the log10 probability by exact counts of single tokens with 0.1 added to each;
    ``score``, the log10 probability by the filter's n-gram counts. A null text counts as empty, repeated rows are
    scored one by one, an empty training table knows no token, and other columns are ignored.
    """
    spark = docs.sparkSession
    counts = stored(count_grams(training, how, text), "gram-counts")
    tokens = counts.where("size = 1").select("gram", "count")
    totals = tokens.agg(F.sum("count").alias("n"), F.count("*").alias("v")).first()
    total, kinds = totals.n or 0, totals.v
    own_part, made, slices = for_every_task(counts, how)
    held = spark.sparkContext.broadcast(own_part)
    common = tokens.orderBy(F.desc("count"), "gram").limit(how.common).toPandas().sort_values("gram")
    known = spark.sparkContext.broadcast((common.gram.to_numpy(), common["count"].to_numpy()))
    whole = max(total, 1) + 0.1 * (kinds + 1)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        end, (common_grams, common_counts) = WordHashes()([_END])[0], known.value
        # What stands before a text: end tokens.
        pads = np.concatenate(_grams([np.full(how.order, end)], how.order, end)).reshape(how.order, -1)[:-1, 0]
        pad_steps = held.value.steps(pads)
        for part in _chunks(batches):
            arrays = _token_arrays(part.text, end)
            ends = _ends(arrays)
            starts = np.concatenate(([0], ends[:-1]))
            grams = _grams(arrays, how.order, end)
            steps = []
            for own in grams:
                different, back = np.unique(own, return_inverse=True)
                steps.append(held.value.steps(different)[back])
                if len(steps) == 1:
                    at = np.minimum(np.searchsorted(common_grams, different.view(np.int64)), max(len(common_grams) - 1, 0))
                    found = common_grams[at] == different.view(np.int64) if len(common_grams) else np.zeros(len(at), bool)
                    exact = np.where(found, common_counts[at] if len(common_grams) else 0, 0)[back]
            steps += [_shifted(own, starts, pad) for own, pad in zip(steps, pad_steps)]
            counts = [_middle(own) for own in steps]
            chances = _log_chances(counts[:how.order], counts[how.order:], whole, how)
            unsure = np.any([own == 0 for own in steps], axis=0) & (not held.value.complete)
            chances[unsure] = 0
            involved = np.stack([own[unsure] for own in grams] + [
                _shifted(own, starts, pad)[unsure] for own, pad in zip(grams, pads)], axis=1).view(np.int64)
            cuts = np.cumsum(np.add.reduceat(unsure.astype(np.int64), starts))[:-1]
            involved = np.split(involved, cuts)
            asked, places = [], []
            for ids, own in zip(involved, np.split(np.stack([own[unsure] for own in steps], axis=1), cuts)):
                asked.append(np.unique(ids[own == 0]))
                places.append(np.where(own == 0, np.searchsorted(asked[-1], ids), -own).astype(np.int32).ravel())
            rare = exact == 0
            base = np.where(rare, 0, np.log10((exact + 0.1) / whole))
            others = [own[rare[a:b]].view(np.int64) for own, a, b in zip(arrays, starts, ends)]
            yield pd.DataFrame({
                "row": row + np.arange(len(part)), "doc_id": part.doc_id.to_numpy(),
                "n_tokens": ends - starts, "n_common": np.add.reduceat((~rare).astype(np.int64), starts),
                "common_score": np.add.reduceat(base, starts), "score": np.add.reduceat(chances, starts),
                "others": others, "unsure": places, "asked": asked})
            row += len(part)

    # Written out, so that row numbers stay the same for both uses.
    scored = stored(docs.select(whole_id(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
                    .mapInPandas(rate, "row bigint, doc_id bigint, n_tokens bigint, n_common bigint, common_score double, "
                                       "score double, others array<bigint>, unsure array<int>, asked array<bigint>"), "scored-texts")
    if not own_part.complete:
        scored = _with_rare_grams(scored, made, slices, whole, how)
    term = F.log10((F.col("count") + 0.1) / F.lit(whole))
    rest = (scored.select("row", F.explode("others").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
            .join(tokens, "gram").groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * term).alias("rare_score")))
    n_rare = F.coalesce("n_rare", F.lit(0))
    unknown = (F.size("others") - n_rare) * F.log10(F.lit(0.1 / whole))
    return scored.join(rest, "row", "left").select(
        real_id("doc_id"), "n_tokens", (F.col("n_common") + n_rare).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + unknown).alias("base_score"), "score")
