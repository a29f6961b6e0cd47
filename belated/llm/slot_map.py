"""Maps of hash values with a fixed size: small enough for every task, whatever they were made from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def map_bits(hashes: int) -> int:
    """``bits`` for a :class:`SlotMap` of so many hashes: one slot in 16 or fewer is in use, until it takes 64 MB."""
    return min(max((16 * hashes).bit_length(), 20), 29)


class SlotMap:
    """Says for a 64-bit hash that it is not in a set, or may be. The more hashes, the more often it may be."""

    def __init__(self, hashes: DataFrame, bits: int) -> None:
        """``hashes`` has one bigint column ``hash``; ``bits``: log2 of the size. Built from parts of 4 KB."""
        self._shift = 64 - bits
        slot = F.shiftrightunsigned("hash", self._shift) + 1
        parts = (hashes.groupBy(F.bitmap_bucket_number(slot).alias("n"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
        self._bytes = np.zeros((1 << bits) // 8, np.uint8)
        for part in parts:
            self._bytes[(part.n - 1) * 4096:part.n * 4096] = np.frombuffer(part.bits, np.uint8)

    @property
    def empty(self) -> bool:
        return not self._bytes.any()

    def flag(self, column: Column) -> Column:
        """:meth:`may_hold` as a column, for a column of hashes. The map is sent to each executor once."""
        sent = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("boolean")
        def held(hashes: pd.Series) -> pd.Series:
            return pd.Series(sent.value.may_hold(hashes.to_numpy()))

        return held(column)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes.view(np.uint64) >> np.uint64(self._shift)).astype(np.int64)
        return (self._bytes[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


class RarityMap:
    """How common 64-bit hashes are: level 0 for those that occur once, 1 from twice on, 2 from 16 and 3 from 256 times.

    Hashes that share a slot share a level, which is then too high, never too low. With ``bits`` for the number of
    slots, it takes ``2 ** (bits - 2)`` bytes.
    """

    _BLOCK, _STEPS, _HELD = 16, (2, 16, 256), 1_000_000

    def __init__(self, source: DataFrame, hashes: Callable[[pd.DataFrame], Iterator[np.ndarray]], bits: int = 27) -> None:
        """``hashes`` gives those of a batch of rows of ``source``, inside tasks."""
        self._shift = 64 - bits
        shift, block, most = np.uint64(self._shift), self._BLOCK, self._HELD

        def packed(held: list[np.ndarray]) -> pd.DataFrame:
            slots, counts = np.unique(np.concatenate(held), return_counts=True)
            number, first = np.unique(slots >> block, return_index=True)
            within = (slots & ((1 << block) - 1)).astype(np.uint16)
            counts = np.minimum(counts, 255).astype(np.uint8)
            ends = [*first[1:], len(slots)]
            return pd.DataFrame({"block": number, "slots": [within[a:b].tobytes() for a, b in zip(first, ends)],
                                 "counts": [counts[a:b].tobytes() for a, b in zip(first, ends)]})

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held, size = [np.empty(0, np.int64)], 0
            for batch in batches:
                for found in hashes(batch):
                    held.append((found >> shift).astype(np.int64))
                    size += len(found)
                    if size > most:
                        yield packed(held)
                        held, size = [np.empty(0, np.int64)], 0
            yield packed(held)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Rows come in order of their block, so one block's sums are held at a time.
            current, sums = None, np.zeros(1 << block, np.int64)

            def levels() -> pd.DataFrame:
                found = np.searchsorted(self._STEPS, sums, side="right").astype(np.uint8).reshape(-1, 4)
                return pd.DataFrame({"block": [current], "levels": [(found << np.arange(0, 8, 2, dtype=np.uint8)).sum(
                    axis=1, dtype=np.uint8).tobytes()]})

            for batch in batches:
                for number, slots, counts in batch.itertuples(index=False):
                    if number != current:
                        if current is not None:
                            yield levels()
                        current, sums = number, np.zeros(1 << block, np.int64)
                    sums[np.frombuffer(slots, np.uint16)] += np.frombuffer(counts, np.uint8)
            if current is not None:
                yield levels()

        parts = source.mapInPandas(count, "block int, slots binary, counts binary")
        rows = (parts.repartition("block").sortWithinPartitions("block")
                .mapInPandas(add, "block int, levels binary").collect())
        size = 1 << (block - 2)
        self._bytes = np.zeros(max(1 << (bits - 2), size), np.uint8)
        for row in rows:
            self._bytes[row.block * size:(row.block + 1) * size] = np.frombuffer(row.levels, np.uint8)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(self._shift)).astype(np.int64)
        return self._bytes[slots >> 2] >> (2 * (slots & 3)).astype(np.uint8) & 3
