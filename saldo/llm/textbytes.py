"""Vectorised access to the texts of an Arrow batch.

The operators that run in Python work on the UTF-8 bytes of many texts at
once. A batch is cut into slices of about ``SLICE_BYTES``, so the working
memory of a task is bounded by that size and by its longest single text,
whatever the number of rows in a batch.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. A word is represented by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

PRIME = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(PRIME, -1, 1 << 64)

# Byte -> lower-cased word byte, or 0 for bytes that separate words.
WORD_BYTES = np.zeros(256, np.uint8)
WORD_BYTES[48:58] = np.arange(48, 58)
WORD_BYTES[65:91] = np.arange(97, 123)
WORD_BYTES[97:123] = np.arange(97, 123)
WORD_BYTES[128:] = np.arange(128, 256)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls up to a slice's length."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Slice:
    """Texts ``first`` to ``first + rows`` of a column as one byte array.

    ``bounds[i]`` and ``bounds[i + 1]`` enclose the bytes of row i.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices; null counts as the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Slice(first, raw[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """Hashes of the words of a slice in text order; ``bounds`` encloses each row's words."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words(part: Slice, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Words of a slice; ``word_bytes`` maps every byte to what it adds to a word, or to 0 if it separates words."""
    b = word_bytes[part.data]
    n = len(b)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = b != 0
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    inner = part.bounds[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    begins[inner] = inside[1:-1][inner]  # a new text starts a new word
    stops[inner - 1] = inside[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(b * powers(PRIME, n), dtype=np.uint64, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(INVERSE, n + 1)[starts])
    return Words(hashes, np.searchsorted(starts, part.bounds), starts, ends)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` successive words, and the bounds of each row's hashes.

    A row with fewer words, but at least one, has a single shingle of all its
    words; a row without words has none.
    """
    h, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    n = len(h)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined[: n - k] += h[k:] * np.uint64(pow(PRIME, k + 1, 1 << 64))
    left = np.repeat(bounds[1:], counts) - np.arange(n)  # words from here to the row's end
    keep = left >= width
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        first = bounds[row]
        keep[first] = True
        joined[first] = sum(int(h[first + k]) * pow(PRIME, k + 1, 1 << 64) for k in range(counts[row])) % (1 << 64)
    made = np.concatenate([[0], np.cumsum(keep)])
    return mix(joined[keep]), made[bounds]
