"""Periodic runs: stretches of text that repeat the same words over and over.

The words of many documents form one sequence, which is recompressed level by
level: equal neighbours merge into blocks, then pairs of neighbours into one
symbol. Where a merge happens depends on neighbouring symbols alone, so equal
stretches are merged alike and two places can be compared from symbol to symbol,
in a number of steps that grows with the logarithm of what they have in common.

A run of at least four periods of q words has one of its first 3 q words at a
multiple of 3 q, and the word q further on is the same. So for every q only those
places are looked at, and each is extended to both sides by such comparisons.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many periods and words.
PERIODS, WORDS = 4, 6
#: Words handled at once; a longer document is handled alone.
STRETCH = 1 << 18


class Level(NamedTuple):
    """A sequence of symbols and how it merges into the next level's."""

    symbols: np.ndarray
    start: np.ndarray  # of each symbol of the next level, and the end
    parent: np.ndarray  # the next level's symbol that holds each symbol
    pairs: bool

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], len(self.symbols) - self.start[::-1], len(self.start) - 2 - self.parent[::-1], self.pairs)


def recompress(symbols: np.ndarray) -> list[Level]:
    """Merges a sequence of numbers from 0 on, by blocks and pairs in turn, until one symbol is left."""
    levels, pairs, draw = [], False, np.random.default_rng(12)
    while len(symbols) > 1:
        if pairs:
            # Symbols are left or right parts by chance; the way round that merges more is taken.
            left = draw.integers(0, 2, symbols.max() + 1).astype(bool)[symbols]
            one, other = left[:-1] & ~left[1:], ~left[:-1] & left[1:]
            joined = one if one.sum() >= other.sum() else other
        else:
            joined = symbols[:-1] == symbols[1:]
        if joined.any():
            start = np.flatnonzero(np.concatenate(([True], ~joined)))
            size = np.diff(start, append=len(symbols))
            last = symbols[start + size - 1].astype(np.int64) + 1 if pairs else size
            rule = symbols[start] * (last.max() + 1) + np.where(size > 1, last, 0)
            levels.append(Level(symbols, np.append(start, len(symbols)), np.repeat(np.arange(len(start)), size), pairs))
            symbols = np.unique(rule, return_inverse=True)[1]
        pairs = not pairs
    return levels


def common(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the sequence has in common from places ``a`` and ``b`` on, which differ.

    The last symbol must occur once.
    """
    x, y = a.copy(), b.copy()
    at = np.arange(len(x))  # still equal
    ended = []
    for level in levels:
        i, j = x[at], y[at]
        p, q = level.parent[i], level.parent[j]
        left, right = level.start[p + 1] - i, level.start[q + 1] - j
        same = level.symbols[i] == level.symbols[j]
        inside = same & ((level.start[p] != i) | (level.start[q] != j))
        step = np.where(inside, 1 if level.pairs else np.minimum(left, right), 0)
        x[at], y[at] = i + step, j + step
        on = same & (~inside | (left == right))
        ended.append(at[~on])
        at = at[on]
        x[at], y[at] = level.parent[x[at]], level.parent[y[at]]
        if not len(at):
            break
    # Where symbols differ, what they stand for may still begin alike.
    at = ended.pop()
    for level, more in zip(reversed(levels[: len(ended)]), reversed(ended)):
        p, q = x[at], y[at]
        i, j = level.start[p], level.start[q]
        size = 1 if level.pairs else np.minimum(level.start[p + 1] - i, level.start[q + 1] - j)
        step = np.where(level.symbols[i] == level.symbols[j], size, 0)
        x[at], y[at] = i + step, j + step
        at = np.concatenate((at, more))
    return x - a


def runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows of start, length and smallest period, in the order of start and period.

    The first and the last symbol must occur once. No run is longer than ``longest``.
    """
    n = len(symbols)
    levels = recompress(symbols)
    mirrored = [level.mirrored() for level in levels]
    found = [np.zeros((0, 3), np.int64)]
    period, end = np.ones(n, np.int64), np.zeros(n, np.int64)  # of a run that covers each place
    low = 1
    while PERIODS * low <= longest:
        periods = np.arange(low, min(2 * low - 1, longest // PERIODS) + 1)
        grid = (PERIODS - 1) * periods
        times = -(-(n - periods) // grid)
        q = np.repeat(periods, times)
        i = (np.arange(len(q)) - np.repeat(np.cumsum(times) - times, times)) * np.repeat(grid, times)
        # A run found before has all multiples of its period, too.
        new = (symbols[i] == symbols[i + q]) & ((end[i] <= i + q) | (q % period[i] != 0))
        i, q = i[new], q[new]
        after, before = common(levels, i, i + q), common(mirrored, n - i, n - i - q)
        length = q + before + after
        full = length >= np.maximum(WORDS, PERIODS * q)
        some = np.unique(np.stack((i - before, length, q), 1)[full], axis=0)
        found.append(some)
        for start, size, step in some[::-1].tolist():
            period[start : start + size], end[start : start + size] = step, start + size
        low *= 2
    every = np.unique(np.concatenate(found), axis=0)
    # Multiples of a period cover the same words.
    every = every[np.append(True, (every[1:, :2] != every[:-1, :2]).any(1))] if len(every) else every
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column(0), batch.column(1)):
            words = (text.as_py() or b"").split()
            if ids and size + len(words) > STRETCH:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(i.as_py())
            texts.append(words)
            size += len(words)
    if ids:
        yield ids, texts


def collapse(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Each text's runs, and its words without those that only repeat a run's first period."""
    number = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes + 1) - sizes  # a symbol of its own stands before each text and after the last
    symbols = np.empty(sizes.sum() + len(texts) + 1, np.int64)
    for at, words in zip(first, texts):
        symbols[at : at + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    edges = np.append(first - 1, len(symbols) - 1)
    symbols[edges] = len(number) + np.arange(len(edges))
    every = runs(symbols, int(sizes.max()))
    split = np.searchsorted(every[:, 0], first)
    for at, words, low, high in zip(first, texts, split, np.append(split[1:], len(every))):
        own = every[low:high] - [at, 0, 0]
        if len(own):
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, own[:, 0] + own[:, 2], 1)
            np.add.at(gone, own[:, 0] + own[:, 1], -1)
            words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
        yield own, b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words: ``(doc_id, runs, collapsed)`` for each row of ``(doc_id, text)``.

    A run is a stretch of at least ``WORDS`` words and ``PERIODS`` periods that cannot
    be extended; ``runs`` holds the number of its first word (from 0), its length
    and its smallest period, in the order of start and period. ``collapsed`` keeps
    the first period of each run and all words outside runs, joined by one space.
    Words end at ASCII white space. A null or empty text has no runs and collapses
    to an empty text. Repeated rows are all returned; other columns are dropped.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _groups(batches):
            found = list(collapse(texts))
            flat = np.concatenate([r for r, _ in found]).reshape(-1, 3)
            rows = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
            ends = pa.array(np.cumsum([0, *(len(r) for r, _ in found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, rows).cast(kind), pa.array([t for _, t in found], pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(work, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """For each row of ``periodic_runs``: the number of runs, the run with most periods, and digests.

    Of runs with equally many periods the first counts; without runs its columns are null.
    """
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    # Lengths in periods are compared as fractions, without rounding.
    most = F.reduce("runs", none, lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.withColumn("best", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
