"""Removing every stretch of text that stands somewhere earlier, by induced suffix sorting.

A stretch counts from ``length`` bytes on. Each window of that length has an anchor, its block of bytes with the
smallest hash, so equal windows have equal anchors, and equal text on the longer side of it. Only anchors that occur
twice or more with the same text on one side matter. The text from those on is sorted by Spark, whose sorter keeps
runs on disk and merges them, and neighbours get the length of their common prefix. The order of the suffixes that start before an anchor is then induced from there: one byte
further left, suffixes stay together if that byte is the same and the common prefix still reaches far enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belated.llm.common import by_size, real_id, stored, whole_id
from belated.llm.shingles import mix
from belated.llm.slot_map import SlotMap, map_bits

_ANCHOR = 32
_PLACE_BITS = 24
#: Bytes of a text that are looked at together; longer texts are read in overlapping parts.
_PART = 4 << 20
_MAP_BITS = 27
#: Bytes of texts whose surroundings a task holds at a time; they take some thirty times as much.
_TOGETHER = 4 << 20


@dataclass(frozen=True)
class Repeats:
    """``length``: bytes from which a repeated stretch is removed, above 32. Anchors that occur more
    than ``group`` times are not sorted in one task; their windows are told apart one by one."""

    length: int = 100
    group: int = 200_000


def _rolled(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each block of ``size`` bytes, a power of two, by joining ever longer halves."""
    found, width = mix(data.astype(np.uint64) + np.uint64(1)), 1
    while width < size:
        found = mix(found[:-width] * np.uint64(0x9E3779B97F4A7C15) + found[width:])
        width *= 2
    return found


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


@dataclass(frozen=True)
class Runs:
    """Runs of windows with one anchor: its hash and place, and the first and last window's start.

    Windows up to ``turn`` reach at least as far to the left of the anchor as the hash ``before`` covers, later ones
    at least as far to the right as ``after`` does.
    """

    anchor: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    turn: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def sides(self) -> np.ndarray:
        """The hashes of all sides that some window covers."""
        return np.concatenate((self.before[self.first <= self.turn], self.after[self.last > self.turn]))

    def shared(self, sides: SlotMap) -> Runs:
        """The runs cut to windows with a side in ``sides``, without those that have none left."""
        first = np.where(sides.may_hold(self.before), self.first, np.maximum(self.first, self.turn + 1))
        last = np.where(sides.may_hold(self.after), self.last, np.minimum(self.last, self.turn))
        some = first <= last
        return Runs(*(values[some] for values in (self.anchor, self.place, first, last, self.turn, self.before, self.after)))


def anchored_runs(data: np.ndarray, length: int) -> Runs:
    """The runs of windows of ``length`` bytes in ``data``."""
    if len(data) < length:
        whole, hashed = np.empty(0, np.int64), np.empty(0, np.uint64)
        return Runs(hashed, whole, whole, whole, whole, hashed, hashed)
    hashes = _rolled(data, _ANCHOR)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    packed = _lowest((hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), length - _ANCHOR + 1)
    first = np.flatnonzero(np.concatenate(([True], packed[1:] != packed[:-1])))
    place = (packed[first] & mask).astype(np.int64)
    half, anchor = (length - _ANCHOR) // 2, hashes[place]
    # Where a side would pass the end of the text, no window covers it.
    left, right = hashes[np.maximum(place - half, 0)], hashes[np.minimum(place + half, len(hashes) - 1)]
    return Runs(anchor, place, first, np.append(first[1:], len(packed)) - 1, place - half,
                mix(anchor * np.uint64(0x9E3779B97F4A7C15) + left), mix(anchor * np.uint64(0xC2B2AE3D27D4EB4F) + right))


def _parts(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(len(data) - length + 1, 1), _PART):
        yield start, data[start:start + _PART + length - 1]


def _later_windows(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The stretches of ``rows`` whose windows stand earlier in another row.

    ``rows`` holds whole groups of one anchor, sorted by anchor and ``tail``, the text from the anchor on.
    """
    heads = [h[::-1] for h in rows["head"]]
    head_size = np.array([len(h) for h in heads])
    tail_size = rows["tail"].str.len().to_numpy()
    tails = np.frombuffer(b"".join(t.ljust(length, b"\0") for t in rows["tail"]), np.uint8).reshape(len(rows), length)
    before = np.frombuffer(b"".join(h.ljust(length, b"\0") for h in heads), np.uint8).reshape(len(rows), length)
    differs = np.concatenate((tails[1:] != tails[:-1], np.ones((len(rows) - 1, 1), bool)), axis=1)
    common = np.minimum(differs.argmax(axis=1), np.minimum(tail_size[1:], tail_size[:-1]))
    anchor = rows.anchor.to_numpy()
    common = np.concatenate(([0], np.where(anchor[1:] == anchor[:-1], common, 0)))
    ids, place = rows.doc_id.to_numpy(), rows.place.to_numpy()
    order = np.lexsort((place, ids))
    left = np.zeros(len(rows), np.uint64)
    found = []
    for back in range(int(head_size.max()) + 1):
        if back:
            left = mix(left * np.uint64(0x9E3779B97F4A7C15) + before[:, back - 1] + np.uint64(1))
        # Rows with a window that starts ``back`` bytes before the anchor, in order of their place in the corpus.
        own = order[(head_size[order] >= back) & (tail_size[order] >= length - back)]
        if len(own) < 2:
            continue
        together = np.cumsum(common < length - back).astype(np.uint64)
        _, first, kind = np.unique(mix(together[own] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ left[own],
                                   return_index=True, return_inverse=True)
        earliest = own[first][kind]
        later = own[(ids[own] != ids[earliest]) | (place[own] != place[earliest])]
        found.append(np.stack((later, place[later] - back)))
    if not found:
        return pd.DataFrame({"doc_id": [], "text_id": [], "start": [], "end": []}, dtype="int64")
    row, start = np.concatenate(found, axis=1)
    by_start = np.lexsort((start, row))
    row, start = row[by_start], start[by_start]
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)))) if len(row) else row
    last = np.append(new[1:], len(row)) - 1 if len(row) else row
    return pd.DataFrame({"doc_id": ids[row[new]], "text_id": rows.text_id.to_numpy()[row[new]],
                         "start": start[new], "end": start[last] + length})


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut between anchors, so that each group is whole."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        anchor = batch.anchor.to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1])) if len(batch) else 0
        if cut or (held and len(batch) and held[-1].anchor.iloc[-1] != anchor[0]):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


_SPAN = "doc_id bigint, text_id bigint, start bigint, end bigint"


def _later_single_windows(around: DataFrame, length: int) -> DataFrame:
    """What :func:`_later_windows` finds, window by window: many more rows, but no group in one task."""
    body, head = F.concat("head", "tail"), F.octet_length("head")
    each = (around.select("doc_id", "text_id", (F.col("place") - head).alias("from"), body.alias("body"))
            .select("doc_id", "text_id", "from", "body", F.explode(F.sequence(F.lit(0), F.octet_length("body") - length)).alias("i"))
            .select("doc_id", "text_id", (F.col("from") + F.col("i")).alias("start"),
                    F.substring("body", F.col("i") + 1, F.lit(length)).alias("window")))
    first = (each.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return (each.join(first, "window").where(F.struct("doc_id", "start") != F.col("first"))
            .select("doc_id", "text_id", "start", (F.col("start") + length).alias("end")))


def repeated_stretches(docs: DataFrame, how: Repeats = Repeats()) -> DataFrame:
    """``doc_id``, ``text_id``, ``start``, ``end`` of stretches of ``docs`` (doc_id, text_id, data) that stand
    earlier: in a document with a smaller id, or in the same one before. Stretches may overlap."""
    length = how.length
    # Which anchors are too frequent for one task is estimated from one in so many of their places.
    every = max(1, how.group // 1000)

    def counted(hashes: np.ndarray, anchor: bool) -> pd.DataFrame:
        kinds, counts = np.unique(hashes, return_counts=True)
        return pd.DataFrame({"anchor": anchor, "hash": kinds.view(np.int64), "n": counts})

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_size(batches, "data", _TOGETHER):
            found = [anchored_runs(part, length) for text in batch.data for _, part in _parts(text, length)]
            yield counted(np.concatenate([runs.sides() for runs in found]), False)
            anchors = np.concatenate([runs.anchor for runs in found])
            yield counted(anchors[mix(anchors + np.arange(len(anchors), dtype=np.uint64)) % np.uint64(every) == 0], True)

    seen = (docs.select("data").mapInPandas(sides, "anchor boolean, hash bigint, n bigint")
            .groupBy("anchor", "hash").agg(F.sum("n").alias("n")))
    frequent = stored(seen.where(F.when(F.col("anchor"), F.col("n") * every > how.group).otherwise(F.col("n") > 1)),
                      "shared-sides")
    repeated = frequent.where("NOT anchor").select("hash")
    shared = docs.sparkSession.sparkContext.broadcast(SlotMap(repeated, map_bits(repeated.count())))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The text around anchors with a shared side; what repeats inside a part of a batch is told apart at once."""
        for batch in by_size(batches, "data", _TOGETHER):
            first: dict[bytes, tuple[int, int]] = {}
            rows = []
            for key, text_id, text in batch.sort_values("doc_id")[["doc_id", "text_id", "data"]].itertuples(index=False):
                for offset, part in _parts(text, length):
                    runs = anchored_runs(part, length).shared(shared.value)
                    for h, p, a, b in zip(runs.anchor.view(np.int64).tolist(), (runs.place + offset).tolist(),
                                          (runs.first + offset).tolist(), (runs.last + offset).tolist()):
                        whole = text[a:b + length]
                        if first.setdefault(whole, (key, a)) < (key, a):
                            # Known already: it only passes through, by a key that spreads over all tasks.
                            rows.append((hash((key, a)), None, None, key, text_id, a, b + length))
                        else:
                            rows.append((h, text[p:b + length], text[a:p], key, text_id, p, 0))
            yield pd.DataFrame(rows, columns=["anchor", "tail", "head", "doc_id", "text_id", "place", "end"])

    def induce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: list[pd.DataFrame] = []

        def anchored() -> Iterator[pd.DataFrame]:
            for batch in batches:
                passing = batch["tail"].isna()
                known.append(batch.loc[passing, ["doc_id", "text_id", "place", "end"]].rename(columns={"place": "start"}))
                if not passing.all():
                    yield batch[~passing]

        for rows in _whole_groups(anchored()):
            yield _later_windows(rows, length)
            while known:
                yield known.pop()
        yield from known

    around = docs.mapInPandas(surroundings, "anchor bigint, tail binary, head binary, doc_id bigint, text_id bigint, "
                                            "place bigint, end bigint")
    crowded = SlotMap(frequent.where("anchor").select("hash"), _MAP_BITS)
    if crowded.empty:
        return around.repartition("anchor").sortWithinPartitions("anchor", "tail").mapInPandas(induce, _SPAN)
    marked = around.withColumn("crowded", crowded.flag(F.col("anchor")) & F.col("tail").isNotNull())
    single = _later_single_windows(marked.where("crowded"), length)
    sorted_text = marked.where("NOT crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor", "tail")
    return single.unionByName(sorted_text.mapInPandas(induce, _SPAN))


def remove_repeats(docs: DataFrame, how: Repeats = Repeats(), doc_id: str = "doc_id", text: str = "text",
                   keep_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` for each row of ``docs``.

    With ``keep_text``, ``kept`` holds the remaining bytes. Texts are UTF-8 bytes; a null one is empty. Rows with
    one id and equal texts are one place in the corpus, so neither makes the other repeat; null ids come first. An
    empty table gives no rows, and other columns are ignored.
    """
    data = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    texts = docs.select(whole_id(doc_id).alias("doc_id"),
                        F.xxhash64(data).alias("text_id"), data.alias("data"))
    spans = stored(repeated_stretches(texts, how).groupBy("doc_id", "text_id")
                   .agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-stretches")
    touched = SlotMap(spans.select(F.xxhash64("doc_id", "text_id").alias("hash")), _MAP_BITS)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for body, found in zip(batch.data, batch.spans):
                pieces, end, gone, count = [], 0, 0, 0
                for span in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
                    if span[0] > end or not count:
                        pieces.append(body[end:span[0]])
                        count += 1
                        gone += span[1] - span[0]
                    else:
                        gone += max(0, span[1] - end)
                    end = max(end, span[1])
                kept.append(b"".join([*pieces, body[end:]]))
                removed.append(gone)
                runs.append(count)
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_bytes": batch.data.str.len(), "n_removed": removed,
                                "n_spans": runs, "kept": kept})

    marked = texts.withColumn("may", touched.flag(F.xxhash64("doc_id", "text_id")))
    whole = marked.where("NOT may").select("doc_id", F.octet_length("data").cast("bigint").alias("n_bytes"),
                                           F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"),
                                           F.col("data").alias("kept"))
    parts = (marked.where("may").drop("may").join(spans, ["doc_id", "text_id"], "left").select("doc_id", "data", "spans")
             .mapInPandas(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
    return whole.unionByName(parts).select(real_id("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        *(["kept"] if keep_text else []))
