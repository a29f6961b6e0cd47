"""Hashed words and word shingles as arrays, computed inside tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

#: Distinct words whose hashes one task remembers before it starts anew.
_REMEMBERED = 300_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: Keep the first 0 to 8 bytes of a 64-bit number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Words with more bytes are rare, and cheaper to hash one by one.
_LONG_WORD = 64


class WordHashes:
    """64-bit hashes of words, each distinct word hashed once."""

    def __init__(self) -> None:
        self._known: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def plain_words(text: str) -> list[bytes]:
    """Words between spaces and U+0009 to U+000D, with A-Z lower-cased, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hashed_words(texts: Iterable[str]) -> list[np.ndarray]:
    """For each text the hashes of its :func:`plain_words`, the same as :class:`WordHashes` gives.

    Words are first told apart by their bytes, read as numbers, so that only one of each kind is cut out and hashed.
    """
    parts = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
    joined = b" ".join([*parts, bytes(8)])
    inside = ~_IS_SPACE[np.frombuffer(joined, np.uint8)[:-8]]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    eight_from = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    kinds, rest = sizes.astype(np.uint64), np.flatnonzero(sizes <= _LONG_WORD)
    for done in range(0, _LONG_WORD, 8):
        rest = rest[sizes[rest] > done]
        block = eight_from[starts[rest] + done] & _FIRST_BYTES[np.minimum(sizes[rest] - done, 8)]
        kinds[rest] = mix(kinds[rest] * _BASE + block)
    for n in np.flatnonzero(sizes > _LONG_WORD).tolist():
        kinds[n] = xxhash.xxh3_64_intdigest(joined[starts[n]:ends[n]])
    different, place = np.unique(kinds, return_inverse=True)
    one = np.empty(len(different), np.int64)
    one[place] = np.arange(len(place))
    words = map(joined.__getitem__, map(slice, starts[one].tolist(), ends[one].tolist()))
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(one))[place]
    return np.split(found, np.searchsorted(starts, np.cumsum([len(part) + 1 for part in parts])[:-1]))


def window_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """The hash of each window of ``size`` tokens; none if there are fewer."""
    if len(tokens) < size:
        return np.empty(0, np.uint64)
    count = len(tokens) - size + 1
    found = tokens[:count].copy()
    for k in range(1, size):
        found = found * _BASE + tokens[k:k + count]
    return mix(found)


def shingle_set(tokens: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct window hashes; fewer words than ``size`` make one shingle, none make an empty set."""
    if 0 < len(tokens) < size:
        return window_hashes(tokens, len(tokens)) + np.uint64(len(tokens))
    return np.unique(window_hashes(tokens, size))
