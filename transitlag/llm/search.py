"""Exact top-k search by BM25 over a sharded inverted index with block-max pruning.

Documents are dealt to shards; each shard is one task's inverted index. Document
frequencies and lengths are summed over all shards first, so every shard scores
with the same weights and the best of each merge into the exact overall result.

Within a shard, many queries are scored together. A word held by few documents adds
to their scores from its list. Frequent words, which make up most of the work, are
added by a matrix product, for blocks of documents: each has a highest possible
score, and is left out where that cannot reach what the k-th best document has so far.

Documents are searched in rounds of 1, 1, 2, 4, ... shards. A round starts with the
k-th best score of those before it, so it finds about k new documents for a query,
however many shards it has, and leaves out blocks from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlag.llm.files import open_file
from transitlag.llm.text import uniform
from transitlag.session import cut_lineage, new_workspace, remove_own_folder

K1, B = 1.2, 0.75
#: Documents per block, and bytes of text per shard.
BLOCK, SHARD = 128, 16 << 20
#: A word is frequent from this share of a shard's documents on; their table has at most so many cells.
FREQUENT, TABLE = 1 / 64, 1 << 23
#: Scores, or list entries, that are held at once while queries are scored.
CELLS = 1 << 19
#: The matrix product has single precision; documents this close to a limit are kept, and those found are scored again.
CLOSE = 1e-4
#: Stands for a null id, which comes last.
NO_ID = 2**63 - 1


def _terms(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's different words, ASCII letters in lower case, and how often each occurs."""
    import xxhash

    words = (text or b"").lower().split()
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), return_counts=True)


class ShardIndex:
    """An inverted index of some documents, with scores before the words' weights.

    Documents that share their most frequent word, mostly those of one language,
    stand together, and among them those of similar length. So a block's bounds
    lie close to what its documents reach.
    """

    def __init__(self, texts: list[bytes], mean_length: float):
        found = [_terms(t) for t in texts]
        lengths = np.array([c.sum() for _, c in found])
        common = np.array([t[c.argmax()] if len(t) else 0 for t, c in found], np.uint64)
        self.at = np.lexsort((lengths, common))
        found, lengths, self.size = [found[i] for i in self.at], lengths[self.at], len(texts)
        held = [len(t) for t, _ in found]
        doc = np.repeat(np.arange(self.size), held)
        tf = np.concatenate([c for _, c in found])
        # Entries by document, from ``begin`` on: the word's place among all words, and its score.
        self.begin = np.cumsum([0, *held])
        self.score = tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[doc] / mean_length))
        self.terms, self.term = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
        holders = np.bincount(self.term, minlength=len(self.terms))
        # Frequent words have a column of the table, other words have none (-1) but a list of documents.
        frequent = np.argsort(-holders)[:min(TABLE // max(self.size, 1), np.count_nonzero(holders >= self.size * FREQUENT))]
        self.column = np.full(len(self.terms), -1)
        self.column[frequent] = np.arange(len(frequent))
        column = self.column[self.term]
        self.table = np.zeros((self.size, len(frequent)), np.float32)
        self.table[doc[column >= 0], column[column >= 0]] = self.score[column >= 0]
        self.most = np.maximum.reduceat(self.table, np.arange(0, self.size, BLOCK))
        listed = np.flatnonzero(column < 0)
        listed = listed[np.argsort(self.term[listed], kind="stable")]
        self.list_doc, self.list_score = doc[listed], self.score[listed]
        self.list_start = np.cumsum([0, *np.where(self.column < 0, holders, 0)])

    def search(self, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """The best documents of each query that reach its limit: queries, documents and scores.

        Each word has the number of its query, in ascending order; ``limits`` has one value
        a query. All documents that may tie with the k-th are included.
        """
        if not len(self.terms) or not len(limits):
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        query, place, weights = query[known], place[known], weights[known]
        entries = np.bincount(query, self.list_start[place + 1] - self.list_start[place], len(limits))
        # A portion ends where its scores or its list entries would exceed the bound.
        portion = np.maximum(np.cumsum(entries), np.arange(len(limits)) * float(self.size)) // CELLS
        starts = [*np.flatnonzero(np.diff(portion, prepend=-1)), len(limits)]
        found = []
        for start, end in zip(starts, starts[1:]):
            words = slice(*np.searchsorted(query, (start, end)))
            at, doc, score = self._score(query[words] - start, place[words], weights[words], k, limits[start:end])
            found.append((at + start, self.at[doc], score))
        return tuple(map(np.concatenate, zip(*found)))

    def _score(self, query: np.ndarray, place: np.ndarray, weights: np.ndarray, k: int, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        n = len(limits)
        entries, word = _spread(self.list_start[place], self.list_start[place + 1], np.arange(len(place)))
        total = np.bincount(self.list_doc[entries] * n + query[word], self.list_score[entries] * weights[word], self.size * n)
        total = total.astype(float, copy=False).reshape(self.size, n)
        frequent = self.column[place] >= 0
        asked = np.zeros((n, self.table.shape[1]), np.float32)
        np.add.at(asked, (query[frequent], self.column[place[frequent]]), weights[frequent])
        bounds = np.maximum.reduceat(total, np.arange(0, self.size, BLOCK)) + self.most @ asked.T
        limits = limits * (1 - CLOSE)
        for block, chosen in enumerate((bounds > 0) & (bounds >= limits)):
            docs = slice(block * BLOCK, (block + 1) * BLOCK)
            total[docs, chosen] += self.table[docs] @ asked[chosen].T
        reached = (total > 0) & (total >= limits)
        many = np.flatnonzero(np.count_nonzero(reached, axis=0) > k)
        if len(many):
            limits[many] = np.maximum(limits[many], np.partition(total[:, many], -k, axis=0)[-k] * (1 - CLOSE))
            reached &= total >= limits
        at, doc = np.nonzero(reached.T)
        return at, doc, self._exact(at, doc, query, place, weights)

    def _exact(self, at: np.ndarray, doc: np.ndarray, query: np.ndarray, place: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of some queries' documents in double precision, from all words of each document."""
        scores, weight = np.zeros(len(doc)), np.zeros(len(self.terms))
        entries, pair = _spread(self.begin[doc], self.begin[doc + 1], np.arange(len(doc)))
        term, score = self.term[entries], self.score[entries]
        for one in np.unique(at):
            words = slice(*np.searchsorted(query, (one, one + 1)))
            pairs = slice(*np.searchsorted(at, (one, one + 1)))
            part = slice(*np.searchsorted(pair, (pairs.start, pairs.stop)))
            np.add.at(weight, place[words], weights[words])
            scores[pairs] = np.bincount(pair[part] - pairs.start, weight[term[part]] * score[part], pairs.stop - pairs.start)
            weight[place[words]] = 0
        return scores


def _spread(start: np.ndarray, end: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start to its end, and for each position the value of its range."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes), np.repeat(values, sizes)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column(0), batch.column(1)):
            ids.append(i.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > SHARD:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: ``(query_id, rank, doc_id, score)``.

    ``docs`` has ``(doc_id, text)``, ``queries`` has ``(query_id, text)``. All
    words of a query count, as often as they occur in it. Equal scores go by the
    smaller ``doc_id``, null last. Null and empty texts match nothing. Repeated
    documents are all ranked; queries with one ``query_id`` count as one text.
    Scores are rounded to 6 digits, so the order of sums plays no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _shards(batches):
            found = [_terms(t) for t in texts]
            terms, counts = np.unique(np.concatenate([t for t, _ in found]), return_counts=True)
            words = sum(int(c.sum()) for _, c in found)
            none = [0] * len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *terms.view(np.int64).tolist()], pa.int64()), pa.array([len(texts), *counts.tolist()], pa.int64()),
                 pa.array([words, *none], pa.int64()), pa.array([sum(map(len, texts)), *none], pa.int64())], ["term", "n", "words", "letters"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1)):
                terms, counts = _terms(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.as_py()] * len(terms), pa.int64()), pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())], ["query_id", "asked", "times"])

    counted, _ = cut_lineage(spark, docs.mapInArrow(frequencies, "term long, n long, words long, letters long"))
    size, total, letters = counted.where("term IS NULL").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "words", "letters")]).first()
    mean = max(total, 1) / max(size, 1)
    held = counted.where("term IS NOT NULL").groupBy("term").agg(F.sum("n").alias("df"))
    asked = queries.select(F.col("query_id").cast("long").alias("query_id"), F.col("text").cast("binary").alias("text"))
    asked = asked.mapInArrow(words, "query_id long, asked long, times long").join(held, F.col("asked") == F.col("term"))
    weight = F.log(1 + (size - F.col("df") + 0.5) / (F.col("df") + 0.5)) * F.col("times")
    asked = asked.groupBy("query_id").agg(F.collect_list("term").alias("terms"), F.collect_list(weight).alias("weights"))
    asked, _ = cut_lineage(spark, asked)

    # A document's round is drawn by a hash: the last round has half of all documents, the one before a quarter, ...
    rounds = max(0, math.ceil(math.log2(max(letters, 1) / SHARD))) + 1
    drawn = F.greatest(F.floor(F.log2(uniform(F.xxhash64("doc_id", "text"), 9))) + rounds, F.lit(0)).cast("int")
    dealt = f"{new_workspace(spark, 'search')}/documents"
    docs.withColumn("round", drawn).write.partitionBy("round").parquet(dealt)
    dealt = spark.read.schema("doc_id long, text binary, round int").parquet(dealt)

    def finder(files: list[str]):
        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import pyarrow.parquet as pq

            for ids, texts in _shards(batches):
                index = ShardIndex(texts, mean)
                names = np.array([NO_ID if i is None else i for i in ids])
                for file in files:
                    with open_file(file) as f:
                        for some in pq.ParquetFile(f).iter_batches(256):
                            limits, last = (some[c].to_numpy() for c in ("limit", "last"))
                            terms, weights = some["terms"], some["weights"]
                            at, hits, scores = index.search(
                                np.repeat(np.arange(len(some)), terms.value_lengths().to_numpy()), terms.flatten().to_numpy().view(np.uint64),
                                weights.flatten().to_numpy(), k, limits - 1e-6)
                            scores, found = scores.round(6), names[hits]
                            better = np.flatnonzero((scores > limits[at]) | (scores == limits[at]) & (found <= last[at]))
                            better = better[np.lexsort((found[better], -scores[better], at[better]))]
                            rank = np.arange(len(better)) - np.searchsorted(at[better], at[better])
                            better = better[rank < k]
                            yield pa.RecordBatch.from_arrays(
                                [some["query_id"].take(pa.array(at[better])), pa.array([ids[i] for i in hits[better]], pa.int64()), pa.array(scores[better])],
                                ["query_id", "doc_id", "score"])

        return best

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    top = None
    for at in range(rounds):
        if top is None:
            limited = asked.select("*", F.lit(0.0).alias("limit"), F.lit(NO_ID).alias("last"))
        else:
            least = top.where(F.col("rank") == k).select(F.col("query_id").alias("q"), F.col("score").alias("limit"), F.coalesce("doc_id", F.lit(NO_ID)).alias("last"))
            limited = asked.join(least, F.col("query_id").eqNullSafe(F.col("q")), "left").drop("q").fillna({"limit": 0.0, "last": NO_ID})
        # Every shard reads all queries, so they lie in few files.
        limited, folder = cut_lineage(spark, limited.repartition(1 + asked.count() // 50_000))
        found = dealt.where(F.col("round") == at).select("doc_id", "text").mapInArrow(finder(limited.inputFiles()), "query_id long, doc_id long, score double")
        if top is not None:
            found = found.unionByName(top.drop("rank"))
        top, _ = cut_lineage(spark, found.withColumn("rank", rank).where(F.col("rank") <= k))
        remove_own_folder(spark, folder)
    return top.select("query_id", "rank", "doc_id", "score")
