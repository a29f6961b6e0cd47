"""Documents whose word-shingle sets are nearly equal, found with signature trees.

Two sets with a Jaccard similarity of ``t`` or more differ in at most ``d`` shingles, where ``d`` follows from
their sizes. If shingles are dealt into more than ``d`` slices by hash, some slice is the same in both. Documents
that agree on a slice, directly or through others, form a group, and no pair across groups can be similar. Slices
with shingles that are rare in the corpus come first, and the others are not needed if there are enough of those. So
passages that many documents repeat group only documents that hold little else.

Inside a group, a tree of signatures does the join: its nodes hold the OR of their sets' bitmaps and the range of
their sizes. Two nodes are compared only if those allow enough overlap, and if they do not belong together already.
Large groups are split into blocks; the set that shares the most slices with others joins every block, so that
blocks grow together in the first pass. What is still apart is then compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from belated.llm.common import real_id, stored, stored_alone, whole_id
from belated.llm.components import components
from belated.llm.shingles import WordHashes, mix, plain_words, shingle_set
from belated.llm.slot_map import RarityMap, SlotMap

_BITS = 2048
_LEAF = 32
_MAP_BITS = 27


@dataclass(frozen=True)
class Similarity:
    """Sets of ``shingle``-word shingles are linked from ``percent`` percent of their union in common.

    At most about ``block`` sets with ``block_shingles`` shingles are compared in one task at a time.
    """

    shingle: int = 5
    percent: int = 80
    block: int = 2000
    block_shingles: int = 4_000_000

    def most_differing(self, size: int) -> int:
        """Shingles in which a set of ``size`` can differ from a linked one, whichever is larger."""
        return size * (100 - self.percent) // self.percent

    def linked(self, common: int | np.ndarray, size_a: int | np.ndarray, size_b: int | np.ndarray):
        return 100 * common >= self.percent * (size_a + size_b - common)


def slice_keys(shingles: np.ndarray, rarity: RarityMap, how: Similarity) -> np.ndarray:
    """Keys of slices of which any two linked, different sets share at least one; those no other set has are left out.

    Where at most ``d`` slices differ, a set needs to give only its first ``d + 1``, in an order that depends on their
    content alone: slices with a rare shingle first, then larger ones. There are more than twice as many slices as
    ``d``, a power of two; a set near a power's lower end also gives the keys that smaller partners use.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.int64)
    differing = how.most_differing(size)
    smallest = -(-size * how.percent // 100)
    rare, mixed = np.append(rarity.levels(shingles), np.uint8(0)), np.append(mix(shingles), np.uint64(0))
    keys = []
    for level in {differing.bit_length() + 1, how.most_differing(smallest).bit_length() + 1}:
        slices = 1 << level
        most = min(differing, slices - 1)
        count = np.bincount((shingles >> np.uint64(64 - level)).astype(np.int64), minlength=slices)
        starts = np.concatenate(([0], np.cumsum(count)[:-1]))
        empty = count == 0
        sums = np.where(empty, np.uint64(0), np.add.reduceat(mixed, starts))
        rarest = np.where(empty, 4, np.minimum.reduceat(rare, starts))
        key = mix(sums + mix(np.arange(slices, dtype=np.uint64) + np.uint64(slices)))
        first = np.lexsort((key, -count, rarest))[:most + 1]
        # With more than ``most`` slices in use, one of them is shared, and empty ones say nothing.
        if np.count_nonzero(count) > most:
            first = first[~empty[first]]
        keys.append(key[first[rarest[first] > 0]].view(np.int64))
    return np.concatenate(keys)


class SignatureTree:
    """Sets in order of size under nodes with OR-combined bitmaps and size ranges, and what is linked so far."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, how: Similarity) -> None:
        self.how, self.sets = how, sets
        self.sizes = np.array([len(s) for s in sets])
        self.labels = labels.copy()
        bits = np.zeros((len(sets), _BITS), bool)
        for row, own in zip(bits, sets):
            row[(own & np.uint64(_BITS - 1)).astype(np.int64)] = True
        self.maps = np.packbits(bits, axis=1).view(np.uint64)
        self.surplus = self.sizes - np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)
        self.links: list[tuple[int, int]] = []

    def _node(self, start: int, end: int) -> tuple:
        key = (start, end)
        if key not in self._nodes:
            part = slice(start, end)
            self._nodes[key] = (np.bitwise_or.reduce(self.maps[part], axis=0), self.surplus[part].max(),
                                self.sizes[start], self.sizes[end - 1])
        return self._nodes[key]

    def _may_link(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        """Whether some set under ``a`` and a different one under ``b`` may be linked and are not connected."""
        one, two = self.labels[slice(*a)], self.labels[slice(*b)]
        if one[0] == two[0] and (one == one[0]).all() and (two == two[0]).all():
            return False
        map_a, surplus_a, low_a, high_a = self._node(*a)
        map_b, surplus_b, low_b, high_b = self._node(*b)
        if 100 * high_a < self.how.percent * low_b or 100 * high_b < self.how.percent * low_a:
            return False
        # Shared shingles fall on shared bits; only shingles beyond a set's bits can add to those.
        most = int(np.bitwise_count(map_a & map_b).sum()) + min(surplus_a, surplus_b)
        return bool(self.how.linked(min(most, high_a, high_b), low_a, low_b))

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link every similar pair of a set in ``a`` and one in ``b`` that is not connected yet."""
        common = np.bitwise_count(self.maps[a][:, None] & self.maps[b][None]).sum(axis=2, dtype=np.int64)
        common += np.minimum(self.surplus[a][:, None], self.surplus[b][None])
        sizes_a, sizes_b = self.sizes[a][:, None], self.sizes[b][None]
        possible = self.how.linked(np.minimum(common, np.minimum(sizes_a, sizes_b)), sizes_a, sizes_b)
        possible &= self.labels[a][:, None] != self.labels[b][None]
        for i, j in zip(*np.nonzero(possible)):
            x, y = a[i], b[j]
            if self.labels[x] != self.labels[y]:
                same = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
                if self.how.linked(same, self.sizes[x], self.sizes[y]):
                    self.links.append((x, y))
                    self.labels[self.labels == self.labels[y]] = self.labels[x]

    def join(self) -> None:
        """Walk pairs of nodes from the root down."""
        self._nodes: dict = {}
        todo = [((0, len(self.sets)), (0, len(self.sets)))]
        while todo:
            a, b = todo.pop()
            if not self._may_link(a, b):
                continue
            if max(a[1] - a[0], b[1] - b[0]) <= _LEAF:
                self.compare(np.arange(*a), np.arange(*b))
                continue
            halves_a, halves_b = _halves(a), _halves(b)
            todo += [(x, y) for x in halves_a for y in halves_b if a != b or x <= y]


def _halves(node: tuple[int, int]) -> list[tuple[int, int]]:
    start, end = node
    middle = (start + end) // 2
    return [node] if end - start <= _LEAF else [(start, middle), (middle, end)]


_SIGNED = "doc_id bigint, text_id bigint, set_id bigint, n_shingles bigint, keys array<bigint>"


def _text_sets(texts: pd.Series, how: Similarity, hashes: WordHashes) -> Iterator[np.ndarray]:
    return (shingle_set(hashes(plain_words(text)), how.shingle) for text in texts)


def signed_documents(docs: DataFrame, how: Similarity, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ids of its text and its shingle set, the set's size and its slice keys."""
    body = F.coalesce(text, F.lit(""))
    hashes = WordHashes()
    rarity = docs.sparkSession.sparkContext.broadcast(
        RarityMap(docs.select(body.alias("text")), lambda batch: _text_sets(batch.text, how, hashes)))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, sizes, keys = [], [], []
            for found in _text_sets(batch.text, how, hashes):
                ids.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                sizes.append(len(found))
                keys.append(slice_keys(found, rarity.value, how))
            yield pd.DataFrame({"doc_id": batch.doc_id, "text_id": batch.text_id, "n_shingles": sizes, "keys": keys,
                                "set_id": np.array(ids, np.uint64).view(np.int64)})

    return (docs.select(whole_id(doc_id).alias("doc_id"), F.xxhash64(body).alias("text_id"),
                        body.alias("text")).mapInPandas(sign, _SIGNED).withColumn("doc_id", real_id("doc_id")))


def _links_in_blocks(blocks: DataFrame, how: Similarity) -> DataFrame:
    """Links (a, b) between sets of one block that connect what has different ``label``\\ s.

    ``blocks`` has ``block``, ``set_id``, ``shingles``, ``label`` and ``first`` (compare with all others first).
    """

    def join(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_id")
        sets = [np.asarray(s, np.int64).view(np.uint64) for s in block.shingles]
        order = np.lexsort((block.set_id, [len(s) for s in sets]))
        block, sets = block.iloc[order], [sets[i] for i in order]
        tree = SignatureTree(sets, block.label.to_numpy(), how)
        for x in np.flatnonzero(block["first"].to_numpy()):
            tree.compare(np.array([x]), np.arange(len(sets)))
        tree.join()
        ids = block.set_id.to_numpy()
        return pd.DataFrame([(ids[x], ids[y]) for x, y in tree.links], columns=["a", "b"], dtype=np.int64)

    return blocks.groupBy("block").applyInPandas(join, "a bigint, b bigint")


def linked_sets(docs: DataFrame, signed: DataFrame, how: Similarity, text: str = "text",
                doc_id: str = "doc_id") -> DataFrame:
    """Links (a, b) that connect all shingle sets which similar pairs connect.

    Only ids move until it is known which sets meet in which block; then the texts of those are read again.
    """
    rows = signed.select("set_id", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    members = stored(rows.join(shared.drop("high"), "key").groupBy("set_id", "low").agg(F.count("*").alias("shared")),
                     "sets-with-shared-slices")
    groups = components(members.select(F.col("set_id").alias("a"), F.col("low").alias("b")))
    popular = members.groupBy("set_id").agg(F.sum("shared").alias("shared"))
    # One document stands for all with its set.
    stands = signed.groupBy("set_id").agg(F.min(F.struct("text_id", "doc_id")).alias("one"),
                                          F.first("n_shingles").alias("n_shingles"))
    chosen = stored(groups.withColumnRenamed("node", "set_id").join(popular, "set_id").join(stands, "set_id")
                    .select("set_id", "root", "shared", "n_shingles", F.col("one.text_id").alias("text_id"),
                            F.col("one.doc_id").alias("stands")), "grouped-sets")
    sizes = chosen.groupBy("root").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total"),
                                       F.max_by("set_id", "shared").alias("hub"))
    blocks = F.ceil(F.greatest(F.col("members") / how.block, F.col("total") / how.block_shingles))
    placed = stored(chosen.join(sizes, "root").withColumn("blocks", blocks)
                    .withColumn("nth", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
                    .select("set_id", "text_id", "stands", "root", "blocks", "nth",
                            (F.col("set_id") == F.col("hub")).alias("first")), "placed-sets")
    body = F.coalesce(docs[text], F.lit(""))
    texts = docs.select(body.alias("text"), F.xxhash64(body).alias("own_text"), docs[doc_id].cast("bigint").alias("own_id"))
    wanted = SlotMap(chosen.select(F.col("text_id").alias("hash")), _MAP_BITS)

    def with_shingles(sets: DataFrame) -> DataFrame:
        """``sets`` with their ``shingles`` in place of the document that stands for them."""
        columns = [f for f in sets.schema if f.name not in ("text_id", "stands")]
        schema = StructType([*columns, StructField("shingles", ArrayType(LongType()))])
        hashes = WordHashes()

        def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [s.view(np.int64) for s in _text_sets(batch.text, how, hashes)]
                yield batch.drop(columns="text").assign(shingles=found)

        held = texts.where(wanted.flag(F.col("own_text")))
        joined = held.join(sets, (held.own_text == sets.text_id) & held.own_id.eqNullSafe(sets.stands))
        return joined.select(*(f.name for f in columns), "text").mapInPandas(shingles, schema)

    meets = F.when(F.col("first"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("nth"))
    first = with_shingles(placed).select(
        F.explode(F.transform(meets, lambda nth: F.struct("root", nth.alias("nth")))).alias("block"), "set_id", "shingles",
        F.col("set_id").alias("label"), "first")
    links = stored(_links_in_blocks(first, how), "links")
    return links.unionByName(_links_across(placed.where("blocks > 1"), with_shingles, links, how))


def _links_across(placed: DataFrame, with_shingles: Callable[[DataFrame], DataFrame], links: DataFrame,
                  how: Similarity) -> DataFrame:
    """Links between blocks of one group: what is apart from the group's largest part meets every block."""
    if placed.isEmpty():
        return links.limit(0)
    found = components(links).withColumnRenamed("node", "set_id").withColumnRenamed("root", "part")
    parts = stored(placed.join(found, "set_id", "left").withColumn("label", F.coalesce("part", "set_id"))
                   .drop("part", "first"), "parts")
    largest = (parts.groupBy("root", "label").agg(F.count("*").alias("n")).groupBy("root")
               .agg(F.max_by("label", F.struct("n", "label")).alias("main")))
    apart = (parts.join(largest, "root").where("label <> main")
             .withColumn("other", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks"))))
    moved = apart.select("set_id", "text_id", "stands", "root", "label", "other",
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("nth"))
    meets = moved.select("root", "nth", "other").distinct()
    stays = parts.join(meets, ["root", "nth"]).select(moved.columns)
    # A set is read once, with the list of all blocks that it joins.
    joins = moved.unionByName(stays).groupBy("set_id", "text_id", "stands", "label").agg(
        F.collect_set(F.struct("root", "nth", "other")).alias("blocks"))
    return _links_in_blocks(with_shingles(joins).select(F.explode("blocks").alias("block"), "set_id", "shingles", "label",
                                                        F.lit(False).alias("first")), how)


def near_duplicates(docs: DataFrame, how: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text"
                    ) -> DataFrame:
    """``doc_id``, ``text_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    The component id is the smallest document id that a chain of links reaches. Texts without words, null ones
    included, are linked with nothing, so theirs is their own id. Repeated rows fall in one component; null ids
    never name a component unless all its ids are null; an empty table gives no rows; other columns are ignored.
    """
    signed = stored(signed_documents(docs, how, doc_id, text), "signed-documents")
    classes = stored_alone(lambda: components(linked_sets(docs, signed, how, text, doc_id)), "linked-sets")
    small = signed.select("doc_id", "text_id", "set_id", "n_shingles")
    firsts = small.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    known = firsts.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    lowest = known.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(known.join(lowest, "root").select("set_id", "component_id"), "named-sets")
    return small.join(named, "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, how: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text"
                     ) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept.

    The document with the smallest id stays, then the one with the smallest text hash; documents without words
    all stay unless they repeat a row.
    """
    found = stored_alone(lambda: near_duplicates(docs, how, doc_id, text), "near-duplicates")
    group = F.when(F.col("n_shingles") > 0, F.struct(F.lit(0).alias("k"), F.col("component_id").alias("v"))).otherwise(
        F.struct(F.lit(1).alias("k"), F.col("doc_id").alias("v")))
    groups = stored(found.select(group.alias("g"), "doc_id", "text_id").groupBy("g").agg(
        F.min(F.struct("doc_id", "text_id")).alias("one"), F.count("*").alias("rows")), "document-groups")
    # Rows that are alone in their group stay where they are; only the others are joined.
    grouped = found.select(group.alias("g"), "doc_id", "text_id").join(groups.where("rows > 1").select("g"), "g")
    doubtful = SlotMap(grouped.select(F.xxhash64("doc_id", "text_id").alias("hash")), _MAP_BITS)
    kept = groups.select(F.col("one.doc_id").alias("id"), F.col("one.text_id").alias("hash")).where(
        doubtful.flag(F.xxhash64("id", "hash")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).cast("bigint").alias("key"),
                       F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"))
    marked = rows.withColumn("doubtful", doubtful.flag(F.xxhash64("key", "text_key")))
    several = marked.where("doubtful")
    one_each = several.join(kept, several.key.eqNullSafe(kept.id) & (several.text_key == kept.hash), "left_semi"
                            ).dropDuplicates(["key", "text_key"])
    return marked.where("NOT doubtful").unionByName(one_each).select(*(F.col("row")[c].alias(c) for c in docs.columns))
