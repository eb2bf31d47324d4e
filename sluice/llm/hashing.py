"""Vectorised hashing of words, word shingles and byte windows inside Arrow batches.

A text's bytes are hashed with a polynomial over 64-bit integers, so the hash of
any stretch follows from two prefix sums.  Long texts are cut into blocks at word
borders, which keeps the working arrays small whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_BYTE_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + 4096)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(data)), out=sums[1:])
    back = _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def _blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    """Pieces of one text, cut at white space once a piece has BLOCK_BYTES."""
    at = 0
    while len(data) - at > BLOCK_BYTES:
        end, step = at + BLOCK_BYTES, 4096
        while end < len(data):
            gap = np.flatnonzero(_IS_SPACE[data[end:end + step]])
            if len(gap):
                end += int(gap[0])
                break
            end, step = end + step, step * 2
        end = min(end, len(data))
        yield data[at:end]
        at = end
    yield data[at:]


def _word_bounds(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; a word never crosses a border."""
    inside = ~_IS_SPACE[data]
    starts, ends = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    starts[:-1] = inside
    starts[1:-1] &= ~inside[:-1]
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    inner = borders[(borders > 0) & (borders < len(data))]
    starts[inner] = inside[inner]
    ends[inner] = inside[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_blocks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the words of every text, several short texts at a time.

    Words are parted by space, tab and line ends.  Yields the position of the
    first text, the borders of the texts among the hashes, and the hashes.
    """
    offsets, data = utf8_buffer(column)
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        texts = data[offsets[at]:offsets[end]]
        if end == at + 1:
            parts = [stretch_hashes(x, *_word_bounds(x, offsets[:0]), lower) for x in _blocks(texts)]
            yield at, np.array([0, sum(map(len, parts))]), np.concatenate(parts)
        else:
            borders = offsets[at:end + 1] - offsets[at]
            starts, ends = _word_bounds(texts, borders)
            yield at, np.searchsorted(starts, borders), stretch_hashes(texts, starts, ends, lower)
        at = end


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n words; a shorter non-empty sequence is one shingle as a whole."""
    n = min(n, len(words))
    if n == 0:
        return words
    total = len(words) - n + 1
    out = np.full(total, n, np.uint64)
    for i in range(n):
        out = (out + words[i:i + total]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mixed(out)


def text_shingles(column: pa.Array, n: int, lower: bool = False) -> Iterator[np.ndarray]:
    """The n-word shingles of each text in order, repeats included."""
    for _, borders, words in word_blocks(column, lower):
        runs = shingle_hashes(words, n) if len(words) >= n else words[:0]
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            yield runs[a:b - n + 1] if b - a >= n else shingle_hashes(words[a:b], n)


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of an Arrow string column; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    sums = sums[size:] - sums[:len(sums) - size]
    sums *= _powers_of(pow(_BASE, -1, 1 << 64), len(sums))
    return mixed(sums)
