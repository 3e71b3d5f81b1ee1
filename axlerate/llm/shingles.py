"""Sets of hashed word shingles, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle, and bytes of text hashed at a time; hashing takes some 35 times their memory.
SIZE, AT_ONCE = 5, 1_000_000
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fixed_numbers(n: int, seed: int) -> np.ndarray:
    """The first ``n`` of a fixed series of odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_OF_BYTE, _OF_PLACE = fixed_numbers(256, 1), fixed_numbers(SIZE, 2)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each run of bytes other than ASCII white space, and where each starts."""
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[codes], prepend=True, append=True))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    inside = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
    letters = codes[np.repeat(starts, lengths) + inside]
    sums = np.add.reduceat(_OF_BYTE[letters] * fixed_numbers(int(lengths.max()), 3)[inside], lengths.cumsum() - lengths)
    return mix(sums), starts


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of five words.

    A-Z are lower-cased; words are runs of characters other than ASCII white space. Fewer words
    than five are one shingle; a text without words, or NULL, has none.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text.as_py() or "").encode().lower())
        size += len(held[-1])
        if size > AT_ONCE:
            yield from _sets(held)
            held, size = [], 0
    yield from _sets(held)


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    words, starts = word_hashes(b" ".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    bounds = np.searchsorted(starts, np.concatenate([[0], ends]))
    rows = np.zeros(max(0, len(words) - SIZE + 1), np.uint64)
    for k in range(SIZE):
        rows += words[k : k + len(rows)] * _OF_PLACE[k]
    rows = mix(rows)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SIZE:
            yield np.unique(rows[a : b - SIZE + 1])
        else:
            yield mix((words[a:b] * _OF_PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0]
