"""Removal of passages that occur more than once, by repeated-phrase automata.

Every word inside a window of ``window`` words that also starts anywhere else
goes, wherever it stands. Texts are kept in shards, files of bounded size that
one task can search:

1. From each window its least phrase of ``PHRASE`` words by hash is noted. Equal
   windows note equal phrases, so a phrase noted once only rules its windows out.
2. Each shard compiles the phrases that recur anywhere into an Aho-Corasick
   automaton and runs all its documents through it. Windows around an occurrence
   may recur; their hashes are counted over all shards.
3. Each shard removes the words of windows counted twice or more.

What is exchanged is at most one row per shard for a phrase or window, however
many documents hold it. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlag.llm.files import new_file, open_file
from transitlag.session import cut_lineage, new_workspace

PHRASE = 8
#: Bytes of text in a shard; a longer document is a shard of its own.
SHARD = 24 << 20


def _codes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _rolling(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` codes."""
    factor, h = np.uint64(0x9E3779B97F4A7C15), np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        h *= factor
        h += codes[i : i + len(h)]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _tally(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different hashes, where each comes first, and whether it comes once (1) or more often (2)."""
    joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    values, first, counts = np.unique(joined, return_index=True, return_counts=True)
    return values.view(np.int64), first, np.minimum(counts, 2)


def _note_phrases(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases noted in a shard: hash, document, word, and 1 or 2 for once or more often."""
    found, docs, at = [], [], []
    for d, text in enumerate(texts):
        words = text.split()
        if len(words) < window:
            continue
        phrases = _rolling(_codes(words), PHRASE)
        noted = np.flatnonzero(np.isin(phrases, np.unique(_least(phrases, window - PHRASE + 1))))
        found.append(phrases[noted])
        docs.append(np.full(len(noted), d))
        at.append(noted)
    values, first, n = _tally(found)
    pick = lambda x: np.concatenate(x)[first] if x else first
    return values, pick(docs), pick(at), n


def _store(docs: DataFrame, window: int, folder: str) -> DataFrame:
    """Writes shards and notes their phrases: ``(shard, path, phrase, doc, at, n)``, and a row with only the path per shard."""
    def write(shard: int, ids: list, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        table = pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.large_binary())})
        with new_file(folder, ".arrow") as (path, out):
            with pa.ipc.new_file(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as w:
                w.write_table(table)
        phrase, doc, at, n = _note_phrases(texts, window)
        none = lambda kind: pa.nulls(1, kind)
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int64()), pa.array([path]), *(none(k) for k in (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], NAMES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(phrase), shard), pa.int64()), pa.nulls(len(phrase), pa.string()), pa.array(phrase),
             *(pa.array(x.astype(np.int32)) for x in (doc, at, n))], NAMES)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                if ids and size + len(text) > SHARD:
                    yield from write(shard, ids, texts)
                    shard, ids, texts, size = shard + 1, [], [], 0
                ids.append(i)
                texts.append(text)
                size += len(text)
        if ids:
            yield from write(shard, ids, texts)

    NAMES = ["shard", "path", "phrase", "doc", "at", "n"]
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    noted = narrow.mapInArrow(work, "shard long, path string, phrase long, doc int, at int, n int")
    return cut_lineage(docs.sparkSession, noted)[0]  # once: another run would write the shards again


def _shard(table: pa.Table) -> pa.Table:
    path = next(p for p in table.column("path").to_pylist() if p)
    with open_file(path) as f:
        return pa.ipc.open_file(f).read_all()


def _recurring(counted: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once over all shards, and those without a key. A key has one row per shard at most."""
    total = F.sum("n").over(Window.partitionBy(key))
    found = counted.where(F.col(key).isNotNull()).withColumn("total", total).where("total > 1").drop("total", "n")
    return found.unionByName(counted.where(F.col(key).isNull()).drop("n"))


def _find_windows(window: int):
    """Searches a shard for its recurring phrases and lists the windows around them."""
    def work(table: pa.Table) -> pa.Table:
        import ahocorasick

        shard = table.column("shard")[0].as_py()
        texts = _shard(table).column("text")
        rows = table.filter(table.column("phrase").is_valid()).sort_by("doc")
        automaton, last, words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), -1, []
        for doc, at in zip(rows.column("doc").to_pylist(), rows.column("at").to_pylist()):
            if doc != last:
                last, words = doc, texts[doc].as_py().split()
            automaton.add_word(b" ".join([b"", *words[at : at + PHRASE], b""]).decode("latin-1"))
        automaton.make_automaton()
        hashes = []
        for text in texts if len(rows) else []:
            words = text.as_py().split()
            if len(words) < window:
                continue
            # One character per byte, and a space on either side of each word.
            ends = [e for e, _ in automaton.iter(b" ".join([b"", *words, b""]).decode("latin-1"))]
            if not ends:
                continue
            spaces = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.searchsorted(spaces, np.array(ends)) - PHRASE + 1
            count = len(words) - window + 1
            edges = np.zeros(count + 1, np.int64)
            np.add.at(edges, np.minimum(np.maximum(starts - (window - PHRASE), 0), count), 1)
            np.add.at(edges, np.minimum(starts + 1, count), -1)
            hashes.append(_rolling(_codes(words), window)[np.cumsum(edges[:-1]) > 0])
        found, _, n = _tally(hashes)
        return pa.table({
            "shard": pa.array(np.full(len(found) + 1, shard), pa.int64()),
            "path": pa.array([next(p for p in table.column("path").to_pylist() if p), *[None] * len(found)], pa.string()),
            "window": pa.array([None, *found.tolist()], pa.int64()),
            "n": pa.array([None, *n.tolist()], pa.int32()),
        })

    return work


def _remove_windows(window: int):
    """Removes the words of recurring windows from a shard's documents."""
    def work(table: pa.Table) -> pa.Table:
        docs = _shard(table)
        recurring = np.unique(table.column("window").drop_null().to_numpy().view(np.uint64))
        sizes, removed, kept = [], [], []
        for text in docs.column("text"):
            words = text.as_py().split()
            gone = np.zeros(len(words), bool)
            if len(words) >= window and len(recurring):
                edges = np.zeros(len(words) + 1, np.int64)
                hashes = _rolling(_codes(words), window)
                place = np.minimum(np.searchsorted(recurring, hashes), len(recurring) - 1)
                starts = np.flatnonzero(recurring[place] == hashes)
                edges[starts] += 1
                edges[starts + window] -= 1
                gone = np.cumsum(edges[:-1]) > 0
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if removed[-1] else b" ".join(words))
        return pa.table({
            "doc_id": docs.column("doc_id"), "n_words": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()),
        })

    return work


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """What is left of every document: ``(doc_id, n_words, n_removed, kept)``.

    Words are runs of bytes other than ASCII white space, compared unchanged.
    ``kept`` joins the remaining words by single spaces, as UTF-8. ``window`` must
    exceed ``PHRASE``. All occurrences go, the first included, and windows are
    judged on the input. A null text has no words; repeated rows repeat their
    passages. Other columns are ignored.
    """
    noted = _store(docs, window, new_workspace(docs.sparkSession, "passages"))
    windows = _recurring(noted, "phrase").groupBy("shard").applyInArrow(
        _find_windows(window), "shard long, path string, window long, n int")
    return _recurring(cut_lineage(docs.sparkSession, windows)[0], "window").groupBy("shard").applyInArrow(
        _remove_windows(window), "doc_id long, n_words long, n_removed long, kept binary")
