"""Hard negatives: rows of other labels that score just below an anchor's positives.

Each positive asks for the best negatives in a window that ends at its own score.
The windows of one anchor overlap, but their upper ends cut the scores into slots
that do not. Every task keeps the best of each slot, these are merged slot by slot,
and a window's answer is read from its own slot downwards.

Anchors are compared with all rows in blocks: they lie in the shared folder, and
each task multiplies its share of the rows with one block of anchors after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlag.llm.files import open_file
from transitlag.session import cut_lineage

#: Anchors per block, rows multiplied with them at once, and rows that a task holds.
ANCHORS, ROWS, SHARE = 128, 1 << 15, 1 << 20


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of a matrix, of floats, which multiply faster, where these stay exact."""
    whole = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    small = max(whole.max(initial=0), -whole.min(initial=0)) < 2**26 / whole.shape[1] ** 0.5
    return whole.astype(float) if small else whole


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices."""
    return a @ b.T if a.dtype == b.dtype else a.astype(np.int64) @ b.T.astype(np.int64)


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first. In no order."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)]))


class Best:
    """The best ``k`` rows seen so far; rows must come in the order that decides between equal scores."""

    def __init__(self, k: int):
        self.k, self.scores, self.rows = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, rows: np.ndarray) -> None:
        if len(self.scores) == self.k:
            better = scores > self.scores.min()
            scores, rows = scores[better], rows[better]
        if len(scores):
            scores, rows = np.concatenate((self.scores, scores.astype(np.int64))), np.concatenate((self.rows, rows))
            kept = np.sort(_top(scores, self.k))
            self.scores, self.rows = scores[kept], rows[kept]


def _best_rows(rows: DataFrame, anchors: DataFrame, k: int, slots: bool) -> DataFrame:
    """For each anchor the best rows of its own label or, with ``slots``, the best rows of other labels in each slot.

    ``(anchor_id, slot, id, score)``. Each task gives at most ``k`` rows a slot.
    """
    files = cut_lineage(rows.sparkSession, anchors)[0].inputFiles()

    def pick(ids: np.ndarray, labels: np.ndarray, vectors: pa.Array) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        held = _matrix(vectors)
        for file in files:
            with open_file(file) as f:
                for block in pq.ParquetFile(f).iter_batches(ANCHORS):
                    names, own = block["id"].to_pylist(), block["label"].to_pylist()
                    asked = _matrix(block["vector"])
                    limits = block["limits"].to_pylist() if slots else [[None]] * len(names)
                    best = [[Best(k) for _ in some] for some in limits]
                    for at in range(0, len(ids), ROWS):
                        scores = _products(asked, held[at : at + ROWS])
                        part_labels, part_ids = labels[at : at + ROWS], ids[at : at + ROWS]
                        for mine, name, label, some, bests in zip(scores, names, own, limits, best):
                            if slots:
                                # Nothing below the lowest window is of use.
                                use = np.flatnonzero((mine <= some[0]["high"]) & (mine >= some[-1]["low"]) & (part_labels != label))
                            else:
                                use = np.flatnonzero((part_labels == label) & (part_ids != name))
                            left, at_rows = mine[use], use + at
                            for i, kept in enumerate(bests):
                                inside = left > some[i + 1]["high"] if i + 1 < len(bests) else np.ones(len(left), bool)
                                kept.add(left[inside], at_rows[inside])
                                left, at_rows = left[~inside], at_rows[~inside]
                    found = [(n, i, b) for n, bests in zip(names, best) for i, b in enumerate(bests)]
                    times = [len(b.rows) for _, _, b in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(np.array([n for n, _, _ in found], np.int64), times)), pa.array(np.repeat(np.array([i for _, i, _ in found], np.int32), times)),
                         pa.array(ids[np.concatenate([b.rows for _, _, b in found])]), pa.array(np.concatenate([b.scores for _, _, b in found]))],
                        ["anchor_id", "slot", "id", "score"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= SHARE:
                yield from share(held)
                held, size = [], 0
        if size:
            yield from share(held)

    def share(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).sort_by("id").combine_chunks()
        return pick(table["id"].to_numpy(), table["label"].to_numpy(), table["vector"].chunk(0))

    found = rows.select("id", "label", "vector").mapInArrow(work, "anchor_id long, slot int, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """Hard negatives for each anchor's best positives: ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` has ``(id, label, vector)`` with vectors of whole numbers, all of one
    length; ``is_anchor`` is a condition on them. The score is the inner product
    with the anchor; the smaller ``id`` wins among equals. An anchor's positives are
    its best other rows of the same label. A positive's negatives are the best rows
    of other labels whose score is from ``low`` to ``high`` percent of its own.

    Rows with a null in any of the three columns or inside the vector, or with an
    empty vector, take no part.
    Of anchors with the same id one counts, that with the least label and vector;
    as positives and negatives repeated rows all count. Inner products must fit 63
    bits. An anchor without positives, or a positive without negatives, has no row.
    """
    spark = rows.sparkSession
    whole = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("asks"))
    whole = whole.where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    whole, _ = cut_lineage(spark, whole.repartition(max(spark.sparkContext.defaultParallelism, 1)))
    anchors = whole.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.label", "a.vector")
    best, _ = cut_lineage(spark, _best_rows(whole, anchors, positives, False).select("anchor_id", F.col("id").alias("positive_id"), "score"))

    # Each different score of a positive ends a slot; its window may reach down through later ones.
    least, most = (F.expr(e) for e in (f"cast(ceil({low} * cast(score AS decimal(20, 0)) / 100) AS long)", f"cast(floor({high} * cast(score AS decimal(20, 0)) / 100) AS long)"))
    windows = best.select("*", least.alias("low"), most.alias("high")).where("low <= high")
    limits = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_set(F.struct("high", "low")), asc=False).alias("limits"))
    asked = anchors.join(limits, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = _best_rows(whole, asked, negatives, True)
    found = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "rank", "id", "score"))).alias("slots"))
    inside = F.filter("slots", lambda n: (n["score"] <= F.col("high")) & (n["score"] >= F.col("low")))
    answers = windows.join(found, "anchor_id").select("*", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "n"))
    return answers.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
                          F.col("score").alias("positive_score"), F.col("n.score").alias("negative_score"))
