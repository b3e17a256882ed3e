"""Words of whole texts as 64-bit hashes, computed for a batch of texts at a time.

A word is a run of characters other than space and the control characters 9 to 13, with A-Z in lower case.
Hashing works on the UTF-8 bytes of an Arrow column, so no text becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACES = [32, *range(9, 14)]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False
#: As a second way to cut texts: words of ASCII letters, digits and all other characters beyond ASCII.
LETTERS_AND_DIGITS = np.arange(256) >= 128
LETTERS_AND_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and low bits of them are as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix((_LOWER + 1).astype(np.uint64) * np.uint64(_MULTIPLIER))


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, as many as the longest slice so far needed."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def word_hashes(texts: pa.Array, is_word: np.ndarray = _IS_WORD) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, hashes) for slices of about a megabyte; a longer text is a slice of its own.

    The words of row ``first + i`` are ``hashes[offsets[i]:offsets[i + 1]]``, in text order. Null counts as empty.
    ``is_word`` says for each byte whether it belongs to words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, *_hash_slice(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first], is_word)
        first = last


def _hash_slice(data: np.ndarray, rows: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    if not n:
        return np.zeros(len(rows), dtype=np.int64), np.zeros(0, dtype=np.uint64)
    inside = is_word[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[rows] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    ends[:-1] &= ~inside[1:] | cut[1:n]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _Powers.of(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up, out=total[1:])
    return np.searchsorted(begins, rows), mix((total[ends] - total[begins]) * down[begins])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; of fewer words, all of them count as one shingle."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = mix(total + words[i: i + len(total)] + np.uint64(i + 1))
    return np.unique(total)
