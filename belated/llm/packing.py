"""Packing token sequences with minimum bin slack.

Texts are cut at the window length, so only their last pieces need company. What fits together depends on
lengths alone, and there are no more of those than the window is long: the plan is made from a count per length,
whatever the number of documents, and pieces then look their places up. Where whole pieces would leave much of a
window empty, one more piece is cut to fill it, and what is left of that piece goes back among the others.
"""

from __future__ import annotations

import re
import string
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from belated.llm.common import real_id, stored, whole_id

#: Results that a :class:`Recent` gathers before it forgets those not used since the last time.
_REMEMBERED = 500_000
_MARKS = string.punctuation.replace("'", "")
_MARKED_WORD = re.compile(rf"([^\W\d_]+)([{re.escape(_MARKS)}]*)")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Recent(dict):
    """Results of ``find`` by key, found when first asked for and kept while in use."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self._find, self._older = find, {}

    def __missing__(self, key: str) -> bytes:
        found = self._older.get(key)
        if found is None:
            found = self._find(key)
        self[key] = found
        return found

    def forget(self) -> None:
        if len(self) > _REMEMBERED:
            self._older = dict(self)
            self.clear()


class WordIds:
    """Token ids of texts from those of their words, as little-endian unsigned 32-bit numbers.

    This is for tokenizer files that never join text across spaces: they give a text the ids of its words in
    turn. Where the file also keeps letters apart from the marks after them and ignores case, as is tried out
    once, ``And,`` takes the ids of ``and`` and ``,``.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._apart = all(self._whole("Word" + m) == self._letters("word") + self._whole(m) for m in _MARKS)
        self._words, self._parts = Recent(self._word), Recent(self._part)

    def _word(self, word: str) -> bytes:
        found = _MARKED_WORD.fullmatch(word) if self._apart else None
        if not found:
            return self._whole(word)
        letters, marks = found.groups()
        return self._parts[letters.lower() if letters.isascii() else letters] + (self._parts[marks] if marks else b"")

    def _part(self, part: str) -> bytes:
        return self._letters(part) if part.isascii() and part.isalpha() else self._whole(part)

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """The ids of lower-case ASCII letters, which need no clean-up first."""
        return _packed([token.id for token in self._tokenizer.model.tokenize(word)])

    def encode(self, text: str) -> bytes:
        self._words.forget()
        self._parts.forget()
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The words of a tokenizer file that this Python worker knows; they stay from task to task."""
    return WordIds(path)


_PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, "
           "nth bigint, body binary")


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int, end_id: int, doc_id: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of at most ``window``.

    ``nth`` numbers the pieces of one length inside their input partition ``part``. ``body`` holds the ids as
    little-endian unsigned 32-bit numbers; pieces as long as the window have it with ``keep_ids`` only.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_ids(tokenizer_path)
        part, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, body in zip(batch.doc_id, batch.text):
                data = known.encode(body) + end
                tokens = len(data) // 4
                for start in range(0, tokens, window):
                    piece = data[4 * start:4 * (start + window)]
                    length = len(piece) // 4
                    rows.append((key, start, length, zlib.crc32(piece), tokens, part, seen[length],
                                 piece if keep_ids or length < window else None))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth", "body"])

    source = docs.select(whole_id(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return source.mapInPandas(cut, _PIECES)


@dataclass
class Plan:
    """Where the pieces of each length go: one row for each length of each filling, as parallel lists.

    From rank ``first`` on, pieces of ``length`` fill sequences from ``sequence`` on with ``each`` pieces from
    ``offset`` on. Only the first ``take`` tokens of a piece go there. If that is not all of it, the rest counts as
    a piece of its own, with ranks from ``rest`` on among those of its length.
    """

    length: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    each: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    take: list[int] = field(default_factory=list)
    rest: list[int] = field(default_factory=list)

    def add(self, *row: int) -> None:
        for column, value in zip(vars(self).values(), row, strict=True):
            column.append(value)


def fill_window(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length together come closest to ``room`` without passing it.

    Bit ``n`` of an integer says that some choice adds up to ``n``. Counts are split into powers of two, and the
    choice is read back from the states before each step.
    """
    reach, limit, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= reach << (length * take) & limit
            left -= take
            take *= 2
    total, chosen = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_windows(counts: dict[int, int], window: int, spare: int = 0) -> Plan:
    """Fill sequences until no piece is left: the longest piece first, and beside it the best choice.

    If that leaves more than ``spare`` tokens of room, the longest of the other pieces is cut to fill it. A filling
    is used as often as the counts allow, so the number of fillings depends on the window, not on the number of
    pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    made, used = Counter(left), Counter()
    plan, sequence = Plan(), 0
    while left:
        longest = max(left)
        others = {**left, longest: left[longest] - 1}
        chosen = Counter(fill_window(others, window - longest))
        chosen[longest] += 1
        room = window - sum(length * n for length, n in chosen.items())
        cut = max((length for length, n in left.items() if n > chosen[length]), default=0) if room > spare else 0
        needed = chosen + Counter([cut] if cut else [])
        times = min(left[length] // n for length, n in needed.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            if n:
                plan.add(length, used[length], n, sequence, offset, length, 0)
                offset += length * n
                used[length] += n * times
        if cut:
            plan.add(cut, used[cut], 1, sequence, offset, room, made[cut - room])
            used[cut] += times
            made[cut - room] += times
            left[cut - room] = left.get(cut - room, 0) + times
        for length, n in needed.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


class Places:
    """Looks up where a plan puts pieces, by their lengths and their ranks among pieces of that length."""

    def __init__(self, plan: Plan) -> None:
        rows = pd.DataFrame(vars(plan), dtype=np.int64).sort_values(["length", "first"])
        self._order = rows.length.to_numpy() * (1 << 48) + rows["first"].to_numpy()
        self._rows = {name: rows[name].to_numpy() for name in rows}

    def find(self, length: np.ndarray, rank: np.ndarray) -> pd.DataFrame:
        """``piece`` (its position in the input), ``skip`` and ``take`` (the part of it), ``sequence_id``, ``offset``."""
        piece, skip, found = np.arange(len(length)), np.zeros(len(length), np.int64), []
        while len(piece) or not found:
            at = np.searchsorted(self._order, length * (1 << 48) + rank, side="right") - 1
            row = {name: values[at] for name, values in self._rows.items()}
            nth = rank - row["first"]
            found.append(pd.DataFrame({
                "piece": piece, "skip": skip, "take": row["take"], "sequence_id": row["sequence"] + nth // row["each"],
                "offset": row["offset"] + nth % row["each"] * length}))
            more = row["take"] < length
            piece, skip, length = piece[more], (skip + row["take"])[more], (length - row["take"])[more]
            rank = (row["rest"] + nth)[more]
        return pd.concat(found, ignore_index=True)


def pack(pieces: DataFrame, window: int, spare: int, keep_ids: bool = False) -> DataFrame:
    """``pieces`` (of :func:`token_pieces`, stored), cut further where the plan says so, with ``sequence_id`` and ``offset``."""
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    starts = per_part.select("part", "length", before.alias("before"))
    counts = {r.length: r.pieces for r in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    places = Places(plan_windows(counts, window, spare))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            found = places.find(batch.length.to_numpy(), batch["rank"].to_numpy())
            whole = batch.iloc[found.piece].reset_index(drop=True)
            cut = (found["take"] < whole.length).to_numpy()
            if keep_ids or cut.any():
                wanted = np.full(len(cut), True) if keep_ids else cut
                bodies = [body[4 * skip:4 * (skip + take)] for body, skip, take in
                          zip(whole.body[wanted], found["skip"][wanted], found["take"][wanted])]
                whole.loc[wanted, "ids_crc32"] = [zlib.crc32(body) for body in bodies]
            yield pd.DataFrame({
                "doc_id": whole.doc_id, "start": whole.start + found["skip"], "length": found["take"],
                "ids_crc32": whole.ids_crc32, "doc_tokens": whole.doc_tokens, "sequence_id": found.sequence_id,
                "offset": found.offset, **({"ids": [np.frombuffer(body, "<i4") for body in bodies]} if keep_ids else {})})

    columns = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return (pieces.join(starts, ["part", "length"])
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("nth") + F.col("before")).alias("rank"), "body")
            .mapInPandas(place, columns + (", ids array<int>" if keep_ids else ""))
            .withColumn("doc_id", real_id("doc_id")))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False, spare: float = 0.01) -> DataFrame:
    """All documents as pieces of sequences of at most ``window`` tokens, with little room left over.

    Every sequence but the last is full up to a share of ``spare``; a document is cut only where it is longer than
    the window or where whole pieces would leave more room than that. A null or empty text is the single
    ``end_id``; repeated rows are packed one by one; an empty table gives no rows; other columns are ignored. The
    only values brought to Spark's driver are the counts of each length.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, window, end_id, doc_id, text, keep_ids), "pieces")
    return pack(pieces, window, int(window * spare), keep_ids)
