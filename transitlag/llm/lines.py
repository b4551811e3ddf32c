"""Removal of repeated and nearly repeated lines.

A line goes if an equal line, or one within ``max_edits`` edits, stands earlier in
the table; a short line goes only for an equal one. Near lines are found by a
segment-partition join: of a line cut into one segment more than there may be
edits, one segment survives unchanged in any line that near, at almost the same
place. So segments are looked up among the substrings of lines of similar length,
and only lines that share one are compared, with a bit-parallel edit distance
confined to a band around the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlag.llm.text import SPACES
from transitlag.session import cut_lineage


def segments(length: int, count: int) -> list[tuple[int, int]]:
    """Start and size of each of ``count`` segments of near equal size, longer ones last."""
    size, longer = divmod(length, count)
    sizes = [size] * (count - longer) + [size + 1] * longer
    return [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]


def probes(length: int, max_edits: int) -> Iterator[tuple[int, int, int, int]]:
    """Substrings of a line that may equal a segment of a line no longer: ``(that length, segment, start, size)``.

    Edits on either side of the segment shift it, and there are only so many of them.
    """
    for other in range(max(length - max_edits, max_edits + 1), length + 1):
        longer = length - other
        for i, (start, size) in enumerate(segments(other, max_edits + 1)):
            after = max_edits - i
            low = max(0, start - i, start + longer - after)
            high = min(length - size, start + i, start + longer + after)
            yield from ((other, i, at, size) for at in range(low, high + 1))


def within(a: str, b: str, most: int) -> bool:
    """Whether ``a`` turns into ``b`` by at most ``most`` insertions, deletions and replacements."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > most:
        return False
    same = 0
    while same < len(a) and a[same : same + 32] == b[same : same + 32]:
        same += 32
    while same < len(a) and a[same] == b[same]:
        same += 1
    a, b = a[same:], b[same:]  # a common start changes nothing
    if len(a) <= most:  # nor does a new one, which lets the band begin inside the line
        a, b = "=" * most + "=" + a, "=" * most + "=" + b
    # Bit k stands for row j - most + k: vertical differences of +1 and -1 inside the band.
    width = 2 * most + 1
    full, up, down = (1 << width + 1) - 1, (1 << width + 1) - 1 ^ (1 << most) - 1, 0
    score = most  # of the band's lowest row, which starts at row `most`
    for j, c in enumerate(b):
        row = j - most
        equal = 0
        for i in range(max(row, 0), min(row + width + 1, len(a))):
            if a[i] == c:
                equal |= 1 << i - row
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up), diagonal & up
        if j + most < len(a):
            score += not diagonal >> 2 * most & 1
        else:  # the last row of `a` has entered the band and moves up in it
            bit = len(a) - 1 - row
            score += (right >> bit & 1) - (left >> bit & 1)
        if score > 3 * most:  # the last columns lower it by one each, and there are at most twice `most`
            return False
        up, down = (left | ~(diagonal >> 1 | right)) & full, diagonal >> 1 & right & full
    return score <= most


def _substring_keys(lines: DataFrame, max_edits: int, probing: bool) -> DataFrame:
    """``(key, line, odd)``: hashes of every line's segments or, if ``probing``, of its substrings that may match another's.

    Every pair of neighbouring characters stands for one bit of ``odd``, which tells
    whether pairs of this bit occur an odd number of times. One edit replaces two
    pairs at most, so it changes four bits at most.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from functools import lru_cache

        import xxhash

        @lru_cache(1 << 14)
        def plan(n: int) -> list[tuple[int, int, int]]:
            parts = probes(n, max_edits) if probing else ((n, i, at, size) for i, (at, size) in enumerate(segments(n, max_edits + 1)))
            return [(length * (max_edits + 1) + i, at, at + size) for length, i, at, size in parts]

        for batch in batches:
            texts = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            if not texts:
                continue
            keys = [xxhash.xxh3_64_intdigest(t[a:b], seed) for t in texts.values() for seed, a, b in plan(len(t))]
            sizes = np.fromiter(map(len, texts.values()), np.int64, len(texts))
            codes = np.frombuffer("".join(texts.values()).encode("utf-32-le"), "<u4")
            ends = np.cumsum(sizes)
            mixed = (codes[:-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) * np.uint64(0xD6E8FEB86659FD93)
            bits = np.append(np.uint64(1) << (mixed >> np.uint64(58)), np.uint64(0))
            bits[ends - 1] = 0  # the last character has no neighbour
            odd = np.bitwise_xor.reduceat(bits, ends - sizes)
            times = [len(plan(n)) for n in sizes.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(np.repeat(np.fromiter(texts, np.int64, len(texts)), times)),
                 pa.array(np.repeat(odd.view(np.int64), times))], ["key", "line", "odd"])

    return lines.select("line", "text").where("text != ''").mapInArrow(work, "key long, line long, odd long")


def near_lines(lines: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of different lines within ``max_edits`` edits, ``a < b``.

    ``lines`` has ``(line, text)``, the text's hash and the text. Repeats are left
    out first, as those of two similar lines would all meet. Empty lines are passed over. Lines that share a segment but differ in
    too many pairs of neighbouring characters are told apart inside the join, so a
    large group of similar lines doesn't produce all its pairs.
    """
    once = lines.select("line", "text").distinct()
    held = _substring_keys(once, max_edits, False).select("key", F.col("line").alias("a"), F.col("odd").alias("odd_a"))
    asked = _substring_keys(once, max_edits, True).select("key", F.col("line").alias("b"), F.col("odd").alias("odd_b"))
    alike = F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= 4 * max_edits
    met = held.join(asked, (held["key"] == asked["key"]) & (F.col("a") != F.col("b")) & alike)
    met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    met, _ = cut_lineage(lines.sparkSession, met)
    wanted, _ = cut_lineage(lines.sparkSession, met.select(F.explode(F.array("a", "b")).alias("line")).distinct())
    texts = lines.join(wanted, "line").groupBy("line").agg(F.first("text").alias("text"))
    texts, _ = cut_lineage(lines.sparkSession, texts)
    pairs = met.join(texts.select(F.col("line").alias("a"), F.col("text").alias("x")), "a")
    pairs = pairs.join(texts.select(F.col("line").alias("b"), F.col("text").alias("y")), "b")

    @F.pandas_udf("boolean")
    def close(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([within(a, b, max_edits) for a, b in zip(x, y)], dtype=bool)

    return pairs.where(close("x", "y")).select("a", "b")


def remove_repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Texts without lines seen earlier: ``(row, text, n_lines, n_removed)``.

    ``row`` is the input row as a struct, so extra columns cannot clash. Earlier
    means a smaller ``doc_id`` (null last), then a line further up. Lines of
    fewer than ``min_chars`` characters, blank ends aside, go only if an equal line
    stands earlier: two edits would make different short lines equal. Blank lines
    always stay. ``n_lines`` counts lines with a character other than white space.
    The rest of a text stays as it is; a null text stays null. Repeated rows share
    one fate, so their lines do not count as repeats of each other. Lines are told
    apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "text"))
    rows = rows.withColumn("text", F.btrim("text", F.lit(SPACES))).where("text != ''").withColumn("line", F.xxhash64("text"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "at").alias("place")
    places, _ = cut_lineage(spark, rows.select("line", place))
    first, _ = cut_lineage(spark, places.groupBy("line").agg(F.min("place").alias("first")))
    near = near_lines(rows.where(F.length("text") >= min_chars).select("line", "text"), max_edits)
    near = near.join(first.select(F.col("line").alias("a"), F.col("first").alias("first_a")), "a")
    near = near.join(first.select(F.col("line").alias("b"), F.col("first").alias("first_b")), "b")
    later = near.select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("near")).distinct()
    known = first.join(later, F.col("line") == F.col("near"), "left").select(F.col("line").alias("l"), "first", "near")
    gone = places.join(known, F.col("line") == F.col("l")).where("near IS NOT NULL OR place != first")
    gone = gone.groupBy(F.col("place.doc_id").alias("d"), F.col("place.text_hash").alias("h")).agg(F.collect_set("place.at").alias("gone"))
    texts = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = texts.join(gone, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    full = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    return texts.select(
        "row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.coalesce(F.size(full), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """The documents with what is left of their texts, and the input's columns."""
    left = remove_repeated_lines(docs, **options)
    return left.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
