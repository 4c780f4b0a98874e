"""Hashed shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base to the powers 0 to size - 1 modulo 2**64, and their inverses."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    powers = [np.full(size, factor, np.uint64) for factor in (_BASE, inverse)]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return powers[0], powers[1]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the bytes of ``data`` times powers of the base, and the inverse powers.

    ``(sums[end] - sums[start]) * inverses[start]`` is a hash of the bytes from start to end,
    wherever they lie.
    """
    powers, inverses = _powers(max(1 << 19, 1 << int(len(data)).bit_length()))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.multiply(data + np.uint64(1), powers[: len(data)], out=sums[1:])
    np.add.accumulate(sums, out=sums)
    return sums, inverses


def in_chunks(texts: Sequence[str], characters: int = 300_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about so many characters, so that arrays stay small; one text is never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that only few texts at a time become Python strings."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def word_shingles(texts: Sequence[str], words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words_each`` words, and where each text's run of hashes ends.

    Words are separated by ASCII white space. A text of fewer words is one shingle of them
    all; a text without words has none.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    ends_of_text = np.cumsum([len(e) + 1 for e in encoded])
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    sums, inverses = prefix_hashes(data)
    edges = np.flatnonzero(np.diff(_SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    words = mix((sums[ends] - sums[starts]) * inverses[starts])

    last = np.searchsorted(starts, ends_of_text)  # words up to the end of each text
    count = np.diff(last, prepend=0)
    padded = np.concatenate([words, np.zeros(words_each, np.uint64)])
    place = np.arange(len(words))
    left = np.repeat(last, count) - place  # words from here to the end of the text
    hashes = np.zeros(len(words), np.uint64)
    for k in range(words_each):
        hashes = hashes * _BASE + np.where(left > k, padded[k : k + len(words)], np.uint64(0))
    whole = (left >= words_each) | (place == np.repeat(last - count, count))
    return mix(hashes[whole]), np.cumsum(np.where(count, np.maximum(count - words_each + 1, 1), 0))


def character_shingles(lines: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """32-bit hashes of all runs of ``width`` characters, with each line's first place and number of runs.

    A line shorter than a run is one run. Between the runs of two lines lie hashes of neither.
    """
    gap = "\0" * width
    hashes = np.frombuffer(gap.join([*lines, gap]).encode("utf-32-le", "replace"), np.uint32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hashes[:-step] * np.uint32(pow(0x9E3779B1, covered, 2**32)) + hashes[step:]
        covered += step
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        hashes ^= hashes >> np.uint32(shift)
        hashes *= np.uint32(factor)
    hashes ^= hashes >> np.uint32(16)
    lengths = np.array([len(line) for line in lines], np.int64)
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    return hashes, starts, np.maximum(lengths - width + 1, 1)


def band_hashes(minima: np.ndarray, rows_each: int) -> np.ndarray:
    """Bucket hashes, a column for each band of ``rows_each`` rows of ``minima`` (a column for each item)."""
    bands = len(minima) // rows_each
    out = np.empty((minima.shape[1], bands), np.uint64)
    for b in range(bands):
        bucket = np.full(minima.shape[1], b + 1, np.uint64)
        for row in minima[b * rows_each : (b + 1) * rows_each]:
            bucket = mix(bucket * _BASE + row)
        out[:, b] = bucket
    return out.view(np.int64)
