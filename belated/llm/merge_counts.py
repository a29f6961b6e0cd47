"""Token counts of texts by byte-pair merging, without making any tokens.

A text starts as one symbol per character. The adjacent pair that stands first in the vocabulary is merged, again and
again, until no pair is in it. Each merge takes one symbol away, so the count is the number of first symbols less the
merges. Pairs wait in a heap and symbols stand in a linked list, so a word of n characters takes n log n steps.

Merges never reach over the start of a word in vocabularies whose pieces hold word marks only in front. So texts are
counted word by word, and workers remember the counts of words that it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_MARK = "▁"
#: Distinct words whose counts a worker remembers before it starts anew, and the longest such word.
_REMEMBERED, _LONGEST = 600_000, 64


class MergeCounter(dict):
    """Counts the tokens of words, and keeps the counts of short ones as its items.

    ``model_file`` holds a byte-pair vocabulary with byte fallback, which leaves texts as they are but for a word mark
    before each word. Pieces that a user adds to match before any merge are not supported.
    """

    def __init__(self, model_file: str) -> None:
        super().__init__()
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = {score: n for n, score in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        self._ranks = {model.id_to_piece(i): scores[model.get_score(i)] for i in plain}
        if len(plain) == len(ids) or not any(map(model.is_byte, ids)):
            raise ValueError(f"{model_file} has no pieces for single bytes")
        if model.normalize(" Aﬁ\n") != f"{_MARK * 2}Aﬁ\n":
            raise ValueError(f"{model_file} changes texts before it splits them")
        longer = "".join(piece for piece in self._ranks if len(piece) > 1)
        if any(_MARK in piece.lstrip(_MARK) for piece in self._ranks):
            raise ValueError(f"{model_file} has pieces that reach over the start of a word")
        # A line feed that no longer piece holds ends a word too, so that words are met again more often.
        end = " " if "\n" in longer else " \n"
        self._words = re.compile(f" +[^{end}]*|[^{end}]+|\n")

    def count(self, text: str) -> int:
        """The number of tokens of a whole text; 0 if it is empty."""
        if not text:
            return 0
        if len(self) > _REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self._words.findall(" " + text.replace(_MARK, " "))))

    def __missing__(self, word: str) -> int:
        tokens = self._merge(word.replace(" ", _MARK))
        if len(word) <= _LONGEST:
            self[word] = tokens
        return tokens

    def _merge(self, word: str) -> int:
        rank, size = self._ranks.get, len(word)
        symbols, after, before = list(word), list(range(1, size + 1)), list(range(-1, size - 1))
        # A pair waits as one number: its rank, then where its left symbol starts.
        heap = [found << 32 | left for left, found in enumerate(map(rank, map(add, word, word[1:]))) if found is not None]
        heapify(heap)
        merges = 0
        while heap:
            entry = heappop(heap)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right == size:
                continue
            pair = symbols[left] + symbols[right]
            if rank(pair) != entry >> 32:
                continue  # one of the two has been merged with another symbol since
            merges += 1
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            after[right] = size
            if following < size:
                before[following] = left
                found = rank(pair + symbols[following])
                if found is not None:
                    heappush(heap, found << 32 | left)
            previous = before[left]
            if previous >= 0:
                found = rank(symbols[previous] + pair)
                if found is not None:
                    heappush(heap, found << 32 | previous)
        unknown = set(symbols).difference(self._ranks, ("",))
        return size - merges + sum(symbols.count(s) * (len(s.encode("utf-8", "surrogatepass")) - 1) for s in unknown)


@lru_cache(maxsize=2)
def _counter(model_file: str) -> MergeCounter:
    """One counter for all tasks that a Python worker runs."""
    return MergeCounter(model_file)


def token_count(text: str | Column, model_file: str) -> Column:
    """The number of tokens in ``text`` as a bigint, without begin, end or added special tokens.

    Null and empty texts have none. Whole texts are counted, however long; each executor reads ``model_file`` itself.
    """

    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with a struct ``row`` of all their columns, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Repeated rows and null ids are kept as they are, an empty table gives no rows, and no column name can clash.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), token_count(docs[text], model_file).alias("n_tokens"))
    size = F.octet_length(F.coalesce(F.col("row")[text], F.lit(""))).cast("bigint")
    return rows.select("row", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
