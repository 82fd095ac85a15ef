"""Runs: stretches in which a text repeats the same words over and over.

A suffix array over each text's words, built by prefix doubling, brings equal
word sequences together. Its common prefixes form a tree of intervals, walked
from the longest prefixes up. Two suffixes that meet in an interval are equal
for as many words as it says. If the words before them differ as well, the
two form a maximal pair, and if they also start close together, the stretch
from the first to the end of the second is a run. Nothing has to be extended.

The first word after which a run repeats is the nearest place where the
interval's words occur again, so each suffix is paired with its nearest
neighbours alone and a text of one repeated word costs no more than another.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.shared import ship_package

#: Shortest run in words, and how many times its period it must be long.
SHORTEST, EXPONENT = 6, 4
#: Texts are searched in groups of about this many words.
AT_ONCE = 1 << 18


def repeated_suffixes(codes: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first words with another of the same text, in order.

    ``codes`` holds one number for each word and ``text`` the text it belongs
    to. Returns where the suffixes start and how many words each shares with
    the one before; every suffix that shares ``least`` words is included.
    """
    n = len(codes)
    key = text * (int(codes.max()) + 1) + codes
    # A suffix's rank is the number of suffixes that sort before all those equal so far.
    rank = np.zeros(n, np.int64)
    active, length, levels = np.arange(n), 0, []
    chosen = active
    while len(active):
        if length:
            follow = np.minimum(active + length, n - 1)
            inside = (active + length < n) & (text[follow] == text[active])
            key = rank[active] * (n + 1) + np.where(inside, rank[follow] + 1, 0)
        order = np.argsort(key, kind="stable")
        key, active = key[order], active[order]
        at = np.arange(len(active))
        new = np.r_[True, key[1:] != key[:-1]]
        old = np.r_[True, rank[active[1:]] != rank[active[:-1]]]
        first = np.maximum.accumulate(np.where(new, at, 0))
        refined = rank.copy()
        refined[active] += first - np.maximum.accumulate(np.where(old, at, 0))
        rank = refined
        levels.append(rank.astype(np.int32) if n < 1 << 31 else rank)
        active = active[~(new & np.r_[new[1:], True])]
        length = 2 * length or 1
        if length <= least:
            chosen = active
    order = chosen[np.argsort(rank[chosen], kind="stable")]
    shared = np.zeros(len(order), np.int64)
    if len(order):
        left, right = order[:-1], order[1:]
        for level in range(len(levels) - 1, -1, -1):
            ranks = np.r_[levels[level], -1]
            x, y = np.minimum(left + shared[1:], n), np.minimum(right + shared[1:], n)
            shared[1:] += ((ranks[x] == ranks[y]) & (x < n) & (y < n)).astype(np.int64) << level
    return order, shared


def maximal_pairs(starts: list[int], shared: list[int], before: list[int], least: int, shortest: int,
                  exponent: int) -> dict[tuple[int, int], int]:
    """The period of every run by its first and last word (exclusive).

    ``starts`` and ``shared`` describe sorted suffixes, ``before`` names the
    word in front of each place. Less than ``least`` shared words make no run.
    """
    runs: dict[tuple[int, int], int] = {}

    def pair(x: int, y: int, common: int) -> None:
        period = y - x
        if before[x] != before[y] and period + common >= max(shortest, exponent * period):
            runs[x, y + common] = min(period, runs.get((x, y + common), period))

    def unite(large: list[int], small: list[int], common: int) -> list[int]:
        if len(large) < len(small):
            large, small = small, large
        for x in small:
            at = bisect_left(large, x)
            if at:
                pair(large[at - 1], x, common)
            if at < len(large):
                pair(x, large[at], common)
        if len(small) == 1:
            insort(large, small[0])
        else:
            large += small
            large.sort()
        return large

    # Open intervals, each with its common prefix and the suffixes seen so far.
    stack: list[tuple[int, list[int]]] = []
    for start, common in zip([*starts, 0], [*shared, 0], strict=True):
        if common < least:
            common = 0
        # The suffixes before this one that share more with each other than with it.
        while len(stack) > 1 and stack[-1][0] >= common and stack[-1][0]:
            inner, members = stack.pop()
            outer, others = stack.pop()
            stack.append((outer, unite(others, members, inner)))
        if not common:
            stack.clear()
        stack.append((common, [start]))
    return runs


def runs_of_texts(texts: list[list[bytes]], shortest: int = SHORTEST,
                  exponent: int = EXPONENT) -> list[list[tuple[int, int, int]]]:
    """For each text, given as words, its runs as (start, length, period), by start and period."""
    sizes = [len(words) for words in texts]
    offsets = np.cumsum([0, *sizes])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not offsets[-1]:
        return found
    names: dict[bytes, int] = {}
    for words in texts:
        names.update(dict.fromkeys(words))
    names = dict(zip(names, range(len(names)), strict=True))
    codes = np.fromiter(map(names.__getitem__, chain.from_iterable(texts)), np.int64, int(offsets[-1]))
    least = min(max(shortest, exponent * period) - period for period in range(1, shortest + 1))
    starts, shared = repeated_suffixes(codes, np.repeat(np.arange(len(texts)), sizes), least)
    before = np.r_[-1, codes[:-1]]
    # No word stands before a text's first, which therefore differs from all others.
    before[offsets[:-1][np.array(sizes) > 0]] = -1
    pairs = maximal_pairs(starts.tolist(), shared.tolist(), before.tolist(), least, shortest, exponent)
    for (first, last), period in sorted(pairs.items(), key=lambda x: (x[0][0], x[1])):
        text = int(np.searchsorted(offsets, first, "right")) - 1
        found[text].append((first - int(offsets[text]), last - first, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, of each run only the first period."""
    if not runs:
        return b" ".join(words)
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)])


def find_runs(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text",
              shortest: int = SHORTEST, exponent: int = EXPONENT) -> DataFrame:
    """Find every run of at least ``shortest`` words and ``exponent`` (2 or more) periods.

    Returns one row for each input row: id_column, runs (start, length and
    period in words, by start and period) and collapsed (the words joined by
    single spaces, with of each run only its first period).

    Texts are searched whole, each on its own, so repeated rows have equal
    results. Null and empty texts have no runs and an empty collapsed text.
    An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    schema = documents.select(F.col(id_column).alias("id")).schema
    kind = schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at, held = [], 0, 0
            for row, value in enumerate(batch.column("text"), 1):
                # bytes.split() parts at space, tab, \n, \v, \f and \r alone.
                words.append((value.as_py() or b"").split())
                held += len(words[-1])
                if held < AT_ONCE and row < batch.num_rows:
                    continue
                runs = runs_of_texts(words, shortest, exponent)
                yield pa.record_batch({
                    "id": batch.column("id").slice(at, len(words)),
                    "runs": pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in found]
                                      for found in runs],
                                     pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                    "collapsed": pa.array([collapsed(w, r).decode() for w, r in zip(words, runs, strict=True)])})
                words, at, held = [], row, 0

    return (documents.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, "
                             "collapsed string").withColumnRenamed("id", id_column))
