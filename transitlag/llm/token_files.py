"""Token ids as compressed binary files that can be read document by document.

A file is a row of independent Zstandard frames followed by a seek table, in the
public seekable format: any Zstandard tool can unpack it, and a reader that wants
one document decompresses only the frames that hold it. The seek table has a
checksum of every frame's content. Ids are little-endian unsigned integers of 2
bytes where the vocabulary allows it, else of 4.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import NativeFile
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlag.llm.bpe import Encoder
from transitlag.llm.files import new_file, open_file
from transitlag.session import bounded_broadcast, cut_lineage, new_workspace

#: Least size of a frame before compression; a frame ends with a document or at four times this size.
FRAME = 1 << 18
TABLE_HEAD, TABLE_END = 0x184D2A5E, 0x8F92EAB1


class FrameWriter:
    """Writes bytes in checksummed frames and the seek table behind them."""

    def __init__(self, out: NativeFile):
        import zstandard

        self.out, self.pack = out, zstandard.ZstdCompressor(level=1).compress
        self.held, self.size, self.frames = [], 0, []

    def write(self, data: bytes) -> None:
        for at in range(0, len(data), 4 * FRAME):
            part = data[at : at + 4 * FRAME]
            self.held.append(part)
            self.size += len(part)
            if self.size >= FRAME:
                self.end_frame()

    def end_frame(self) -> None:
        import xxhash

        data = b"".join(self.held)
        packed = self.pack(data)
        self.out.write(packed)
        self.frames.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self.end_frame()
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0x80, TABLE_END)
        self.out.write(struct.pack("<II", TABLE_HEAD, len(table)) + table)


class FrameReader:
    """Reads any stretch of a file's uncompressed content, through the frames that hold it."""

    def __init__(self, file: NativeFile):
        self.file = file
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != TABLE_END:
            raise ValueError("the file has no seek table")
        rows = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.checks = rows[:, 2]
        self.packed = np.concatenate([[0], np.cumsum(rows[:, 0])])
        self.plain = np.concatenate([[0], np.cumsum(rows[:, 1])])
        self.last = (-1, b"")

    def frame(self, k: int) -> bytes:
        import xxhash
        import zstandard

        if self.last[0] != k:
            packed = self.file.read_at(int(self.packed[k + 1] - self.packed[k]), int(self.packed[k]))
            data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.plain[k + 1] - self.plain[k]))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checks[k]:
                raise ValueError(f"frame {k} is damaged")
            self.last = (k, data)
        return self.last[1]

    def read(self, start: int, size: int) -> Iterator[bytes]:
        k = int(np.searchsorted(self.plain, start, "right")) - 1
        while size > 0:
            skip = start - int(self.plain[k])
            part = self.frame(k)[skip : skip + size]
            yield part
            start, size, k = start + len(part), size - len(part), k + 1


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encodes all texts, ``end_id`` after each, into files in ascending ``doc_id`` order.

    Returns the index, one row per document: ``(doc_id, file, part, at, n_tokens,
    width)``, where ``at`` counts the ids before it in its file and ``part``
    numbers the files in order. A null text is empty and gives the end id alone;
    a null ``doc_id`` comes first; rows with one ``doc_id`` go by text. Other
    columns are ignored. An empty table gives no files.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        encoder = Encoder(tokenizer)
        width = 2 if max(encoder.library.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        end, part, at = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        with new_file(folder, ".zst") as (path, out):
            writer = FrameWriter(out)
            for batch in (b for some in ([first], batches) for b in some):
                for k in range(0, len(batch), 256):
                    rows = batch.slice(k, 256)
                    sizes = []
                    for ids in encoder.encode([t or "" for t in rows.column(1).to_pylist()]):
                        ids = np.frombuffer(ids + end, "<u4")
                        writer.write(ids.astype(f"<u{width}").tobytes())
                        sizes.append(len(ids))
                    starts = at + np.cumsum([0, *sizes])
                    at, n = int(starts[-1]), len(rows)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), pa.array([path] * n), pa.array([part] * n, pa.int32()), pa.array(starts[:-1], pa.int64()),
                         pa.array(sizes, pa.int64()), pa.array([width] * n, pa.int32())],
                        ["doc_id", "file", "part", "at", "n_tokens", "width"])
            writer.close()

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = ordered.mapInArrow(work, "doc_id long, file string, part int, at long, n_tokens long, width int")
    return cut_lineage(docs.sparkSession, index)[0]  # once: another run would write the files again


def read_token_files(index: DataFrame) -> DataFrame:
    """The ids of the indexed documents: ``(doc_id, file, at, n_tokens, ids)``, ids as little-endian 32-bit integers.

    Pass any part of an index; only the frames that hold its documents are read.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            for k in range(0, len(batch), 256):
                rows = batch.slice(k, 256)
                texts = []
                for file, at, n, width in zip(*(rows.column(c).to_pylist() for c in ("file", "at", "n_tokens", "width"))):
                    if file != path:
                        path, reader = file, FrameReader(open_file(file))
                    texts.append(np.frombuffer(b"".join(reader.read(at * width, n * width)), f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("doc_id", "file", "at", "n_tokens")), pa.array(texts, pa.binary())],
                    ["doc_id", "file", "at", "n_tokens", "ids"])

    return index.select("doc_id", "file", "at", "n_tokens", "width").mapInArrow(
        work, "doc_id long, file string, at long, n_tokens long, ids binary")


def token_stream(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Writes all documents to token files and reads them back with their place in the whole stream.

    Returns ``(doc_id, start, n_tokens, ids)``; ``start`` counts the ids of all
    documents before.
    """
    index = write_token_files(docs, tokenizer, end_id, new_workspace(docs.sparkSession, "tokens"))
    # One row per file.
    files = index.groupBy(F.col("file").alias("of"), "part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = bounded_broadcast(files.select("of", F.coalesce(before, F.lit(0)).alias("before")))
    back = read_token_files(index)
    return back.join(files, F.col("file") == F.col("of")).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")
