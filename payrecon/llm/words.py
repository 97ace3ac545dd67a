"""Words and word n-grams of whole text columns as 64-bit hashes, computed with numpy.

The bytes of many texts are handled at once, in slices of bounded size, so the work per
word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RNG.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _folded(separator) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and a random value per byte that ignores A-Z's case."""
    word = np.array([not separator(b) for b in range(256)])
    value = _BYTE.copy()
    value[65:91] = value[97:123]
    return word, value


# Words between white space, and runs of letters, digits and non-ASCII bytes.
BY_SPACE = _folded(lambda b: b == 32 or 9 <= b <= 13)
BY_ALNUM = _folded(lambda b: b < 128 and not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of texts with about ``limit`` bytes at most.

    A null text has no bytes; one text longer than the limit is a slice of its own.
    """
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(flat):
        end = max(int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1, row + 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Hasher:
    """Rolling hashes; keeps the powers of its base from slice to slice."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Sums of values times the base's powers, from which any stretch's hash follows."""
        if len(self.powers) <= len(values):
            n = len(values) + 1
            one = np.ones(1, np.uint64)
            self.powers = np.concatenate([one, np.full(n, _BASE, np.uint64).cumprod(dtype=np.uint64)])
            self.inverses = np.concatenate([one, np.full(n, _INVERSE, np.uint64).cumprod(dtype=np.uint64)])
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[: len(values)], dtype=np.uint64)])

    def stretches(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.inverses[starts])

    def words(self, data: np.ndarray, offsets: np.ndarray, kind=BY_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word in order, and where each text's words begin (one end more)."""
        inside = kind[0][data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
        after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return self.stretches(self.prefix(kind[1][data]), starts, ends), np.searchsorted(starts, offsets)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each place on; texts are not told apart."""
    count = max(len(words) - n + 1, 0)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total += words[k : k + count] * _PLACE[k]
    return mix(total)
