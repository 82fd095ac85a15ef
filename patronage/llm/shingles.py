"""Hashed word shingles of whole texts, computed on Arrow buffers with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
#: Texts are hashed in groups of about this many bytes, which bounds the memory.
GROUP_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTERS = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64, kept between calls."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _BACK)):
            steps = np.full(max(n, GROUP_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def text_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, their bytes, offsets into them); null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + GROUP_BYTES, "right")) - 1)
        yield at, data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and where each text's words begin."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_GAP[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]] | cut[:-1]))
    ends = np.flatnonzero(inside & (np.r_[~inside[1:], True] | cut[1:])) + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    A text with fewer words than a shingle has one, of all its words; a text
    without words has none.
    """
    words, begins = word_hashes(data, offsets)
    rolled = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for step in range(SHINGLE):
        rolled = rolled * _BASE + words[step:len(words) - SHINGLE + 1 + step] if len(rolled) else rolled
    rolled = mixed(rolled)
    for at, to in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        if to - at >= SHINGLE:
            found = np.sort(rolled[at:to - SHINGLE + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        elif to > at:
            short = np.uint64(to - at)
            for word in words[at:to]:
                short = mixed(np.array([short ^ word]))[0]
            yield np.array([short])
        else:
            yield np.empty(0, np.uint64)
