"""Sets of five-word shingles as 64-bit hashes, computed over whole Arrow columns with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
# Bytes of text hashed at a time; a longer text is hashed alone.
CHUNK = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that makes near values look unrelated (splitmix64's last step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of consecutive texts, with the offsets of each text in them; nulls are empty."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (A-Z lowered), and where each text's words begin in the result."""
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    breaks = np.unique(offsets)
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word also starts and ends where one text meets the next.
    touching = inside[breaks] & inside[breaks + 1]
    starts[breaks[touching]] = ends[breaks[touching]] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
        (_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)))
    back = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text.

    A text with fewer than five words has its whole sequence as its one shingle; one without words
    has an empty set.
    """
    for data, offsets in _chunks(texts):
        words, first = _word_hashes(data, offsets)
        padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
        factors = _powers(0xD6E8FEB86659FD93, WORDS)
        windows = mix(sum((padded[k:k + len(words)] * factors[k] for k in range(1, WORDS)), padded[:len(words)].copy()))
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= WORDS:
                yield np.unique(windows[a:b - WORDS + 1])
            elif b > a:
                yield mix(np.array([np.sum(words[a:b] * factors[:b - a], dtype=np.uint64) + np.uint64(b - a)]))
            else:
                yield words[:0]
