"""Vectorised hashing of the words of many texts at once.

A word is a run of bytes other than the ASCII white space ``\\x20\\x09-\\x0D``.
Words are hashed as polynomials over their bytes modulo 2**64, taken from one
running sum per block of text, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
WORDS = ~SPACES
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BLOCK = 1 << 21
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i in 0..n-1."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _BLOCK + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 2 * _BLOCK:
            _powers[base] = known
    return known[:n]


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every pair of bounds."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(pow(base, -1, 1 << 64), len(values) + 1)[starts])


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes with each text's bounds in them, some megabytes at a time."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _BLOCK, "right")) - 1)
        yield data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        at = to


def small_batches(batches: Iterator[pa.RecordBatch], text: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy())
        at = 0
        while at < len(size):
            to = max(at + 1, int(np.searchsorted(size, most + (size[at - 1] if at else 0), "right")))
            yield batch.slice(at, to - at)
            at = to


def runs(kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of one non-zero kind, none across a text's bounds."""
    edge = np.ones(len(kinds) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:-1])
    edge[bounds] = True
    at = np.flatnonzero(edge)
    real = kinds[at[:-1]] != 0
    return at[:-1][real], at[1:][real]


def word_blocks(
    texts: pa.Array, lower: bool = False, kinds: np.ndarray = WORDS
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some megabytes of texts at a time: bytes, bounds of the texts in them, and start, end and hash of every word.

    ``kinds`` gives each byte value a kind; a word is a run of one kind other than zero.
    """
    for data, bounds in blocks(texts):
        starts, ends = runs(kinds[data], bounds)
        data = LOWER[data] if lower else data
        yield data, bounds, starts, ends, _sums(data + np.uint64(1), starts, ends, _BYTE_BASE)


def word_hashes(texts: pa.Array, lower: bool = False, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (as in :func:`word_blocks`), and where each text's words start (one more bound at the end)."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, bounds, starts, _, found in word_blocks(texts, lower, kinds):
        hashes.append(found)
        counts.append(np.diff(np.searchsorted(starts, bounds)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every window of ``size`` consecutive words of one text."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    at = np.flatnonzero(np.arange(size, len(words) + size) <= ends)
    return at, _sums(words, at, at + size, _WORD_BASE)
