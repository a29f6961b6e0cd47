"""Benchmark decontamination by greedy string tiling.

Documents are searched for short word windows that a benchmark item has too. Where there are some, the longest
common stretches of item and document are marked, longest first and without overlap, until none of a minimum
length is left. An item counts as leaked if enough of its words are marked, in whatever order they come.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belated.llm.common import real_id, stored, whole_id
from belated.llm.shingles import WordHashes, window_hashes
from belated.llm.slot_map import SlotMap

_WORD = re.compile(r"[^\W_]+")
#: Size of the map of benchmark windows that every task gets, in bits: 4 MB, whatever the benchmark's size.
_MAP_BITS = 25


@dataclass(frozen=True)
class Tiling:
    """Stretches of ``tile`` words or more count; ``coverage`` of an item's words make it leaked."""

    tile: int = 5
    coverage: float = 0.6


def _tokens(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's letters-and-digits words in lower case: neither marks nor spacing hide a passage."""
    return hashes([w.encode("utf-8", "surrogatepass") for w in _WORD.findall(text.lower())])


def _runs(free: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches of unmarked positions that hold a window of ``size``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], free, [False])).astype(np.int8)))
    yield from ((a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a >= size)


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(place in text, place in item, length) of the tiles of two token arrays, found by running Karp-Rabin.

    Windows of a search length are matched by hash and extended. If something much longer turns up, the search
    starts again at that length; otherwise it goes on with half the length, down to ``least``.
    """
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    tiles, size = [], max(least, 20)
    while True:
        places: dict[int, list[int]] = {}
        for a, b in _runs(free_item, size):
            for k, h in enumerate(window_hashes(item[a:b], size).tolist()):
                places.setdefault(h, []).append(a + k)
        found, longest = [], 0
        for a, b in _runs(free_text, size):
            past: dict[int, int] = {}  # by diagonal: where its last match ended
            for k, h in enumerate(window_hashes(text[a:b], size).tolist()):
                for j in places.get(h, ()):
                    i = a + k
                    if past.get(i - j, 0) > i:
                        continue
                    n = 0
                    while (i + n < len(text) and j + n < len(item) and free_text[i + n] and free_item[j + n]
                           and text[i + n] == item[j + n]):
                        n += 1
                    if n >= size:
                        past[i - j] = i + n
                        found.append((n, i, j))
                        longest = max(longest, n)
        if longest > 2 * size:
            size = longest
            continue
        shortened = False
        for n, i, j in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
            if free_text[i:i + n].all() and free_item[j:j + n].all():
                free_text[i:i + n] = free_item[j:j + n] = False
                tiles.append((i, j, n))
            else:
                shortened = True
        if shortened:  # what is left of an overlapped match may still be long enough
            continue
        if size == least:
            return tiles
        size = max(least, size // 2)


def find_leaks(docs: DataFrame, benchmark: DataFrame, how: Tiling = Tiling(), doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``text_id``, ``item_id``, ``item_words``, ``matched_words``, ``tiles`` and ``coverage`` of each
    leaked item in each document.

    Items with fewer words than a tile are too short to tell and never match, and neither do null texts. Repeated
    rows give one result; empty tables give none; other columns are ignored.
    """

    def cut_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            tokens = [_tokens(t, hashes) for t in batch.text]
            yield pd.DataFrame({"item_id": batch.item_id, "item": [t.view(np.int64) for t in tokens],
                                "windows": [np.unique(window_hashes(t, how.tile)).view(np.int64) for t in tokens]})

    items = stored(benchmark.select(whole_id(item_id).alias("item_id"), F.col(item_text).alias("text"))
                   .where("text IS NOT NULL").distinct()
                   .mapInPandas(cut_items, "item_id bigint, item array<bigint>, windows array<bigint>"), "items")
    seeds = items.select("item_id", "item", F.explode("windows").alias("window"))
    present = SlotMap(seeds.select(F.col("window").alias("hash")), _MAP_BITS)

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stretches of documents all of whose windows may be in the benchmark."""
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for key, text_id, body in zip(batch.doc_id, batch.text_id, batch.text):
                tokens = _tokens(body, hashes)
                windows = window_hashes(tokens, how.tile)
                for a, b in _runs(present.may_hold(windows), 1):
                    rows.append((key, text_id, a, tokens[a:b + how.tile - 1].view(np.int64),
                                 np.unique(windows[a:b]).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_id", "start", "part", "windows"])

    found = stored(docs.where(F.col(text).isNotNull())
                   .select(whole_id(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_id"),
                           F.col(text).alias("text"))
                   .mapInPandas(passages, "doc_id bigint, text_id bigint, start int, part array<bigint>, "
                                          "windows array<bigint>"), "passages")
    # The parts of one document that share a window with one item: never more than the document itself.
    pairs = (found.select("doc_id", "text_id", "start", "part", F.explode("windows").alias("window"))
             .join(seeds.select("item_id", "window"), "window").groupBy("doc_id", "text_id", "item_id")
             .agg(F.collect_set(F.struct("start", "part")).alias("parts"))
             .join(items.select("item_id", "item"), "item_id"))

    def tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text_id, item, parts, tokens in zip(batch.doc_id, batch.text_id, batch.item_id, batch.parts, batch.item):
                # A token that no item has keeps the parts of a document from joining up.
                pieces = [np.append(np.asarray(p["part"], np.int64), 0).view(np.uint64)
                          for p in sorted(parts, key=lambda p: p["start"])]
                tiles = greedy_tiles(np.concatenate(pieces), np.asarray(tokens, np.int64).view(np.uint64), how.tile)
                matched = sum(n for *_, n in tiles)
                rows.append((key, text_id, item, len(tokens), matched, len(tiles), matched / len(tokens)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_id", "item_id", "item_words", "matched_words", "tiles",
                                              "coverage"])

    return pairs.mapInPandas(tile, "doc_id bigint, text_id bigint, item_id bigint, item_words int, matched_words int, "
                                   "tiles int, coverage double").where(F.col("coverage") >= how.coverage
                                                                       ).withColumns({c: real_id(c) for c in ("doc_id", "item_id")})


def drop_leaking(docs: DataFrame, benchmark: DataFrame, how: Tiling = Tiling(), doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``docs`` without the documents that leak a benchmark item, all columns kept."""
    leaks = stored(find_leaks(docs, benchmark, how, doc_id, text).select(
        F.col("doc_id").alias("id"), F.col("text_id").alias("hash")).distinct(), "leaking-documents")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).cast("bigint").alias("key"),
                       F.xxhash64(text).alias("text_key"))
    kept = rows.join(leaks, rows.key.eqNullSafe(leaks.id) & (rows.text_key == leaks.hash), "left_anti")
    return kept.select(*(F.col("row")[c].alias(c) for c in docs.columns))
