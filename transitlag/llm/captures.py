"""Web captures: WARC archives and one globally ordered index of them.

Each task writes one archive whose records are sorted by URL key, capture time
and page, so its index is a sorted run. The runs are merged as in an external
sort: every merge task gets one key range of all runs and merges its slices with
a loser tree. The result lists the capture history of each URL in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlag.llm.files import new_file, open_file
from transitlag.session import cut_lineage, new_workspace

INDEX = "url_key string, captured_at string, page_id long, archive string, offset long, length long"
HISTORY = INDEX + ", record_type string, refers_to long, payload_bytes long, payload_digest string"


def url_key(url: Column) -> Column:
    """A URL's sort key: host labels from the right, then the rest without its fragment; null counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def merge_runs(runs: Sequence[Sequence]) -> Iterator:
    """Merges sorted runs with a loser tree: each next item costs one comparison per level."""
    count = max(1, len(runs))
    sources = [iter(r) for r in runs]
    end = object()
    heads = [next(s, end) for s in sources] or [end]
    # Runs at their end lose to all others; equal items go by run.
    wins = lambda a, b: heads[b] is end or (heads[a] is not end and (heads[a], a) < (heads[b], b))
    losers, winner = [0] * count, list(range(count))
    nodes = [0] * count + winner
    for n in range(count - 1, 0, -1):
        a, b = nodes[2 * n], nodes[2 * n + 1]
        nodes[n], losers[n] = (a, b) if wins(a, b) else (b, a)
    best = nodes[1] if count > 1 else 0
    while heads[best] is not end:
        yield heads[best]
        heads[best] = next(sources[best], end)
        n = (best + count) // 2
        while n:
            if wins(losers[n], best):
                losers[n], best = best, losers[n]
            n //= 2


def _header(value: object) -> str:
    return "".join(c if c.isprintable() else " " for c in str(value))


def record(page: int | None, url: str | None, captured_at: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record, compressed on its own. With ``refers_to`` it is a revisit and leaves the payload out."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page)}",
             f"WARC-Date: {captured_at}", f"WARC-Target-URI: {_header(url or '')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> dict:
    """What a record says about its payload; a response's payload is measured and digested anew."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    said, digest = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    size = int(http.decode().rsplit("Content-Length: ", 1)[1])
    if fields["WARC-Type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (digest, len(payload)) != (said, size):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = fields.get("WARC-Refers-To", "<urn:page:>")[10:-1]
    return {"record_type": fields["WARC-Type"], "refers_to": int(number) if number else None, "payload_bytes": size, "payload_digest": said}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Writes one record per page and returns the archives' sorted index runs, with the columns of ``INDEX``.

    ``pages`` has ``(page_id, url, html)`` and may have a timestamp
    ``captured_at``, else 1970 began. The payload is the HTML in UTF-8; null is
    empty. Of equal payloads of at least ``min_revisit_bytes``, the smallest
    ``page_id`` is a response and other pages revisit it. Rows that repeat this id
    are responses too, as are equal payloads without any id.
    """
    at = F.col("captured_at") if "captured_at" in pages.columns else F.lit(None).cast("timestamp")
    at = F.coalesce(F.date_format(F.to_utc_timestamp(at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", url_key(F.col("url")).alias("url_key"), at.alias("captured_at"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = rows.groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("first"))
    revisits = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(first, F.col("digest") == F.col("same")).select(
        "page_id", "url", "url_key", "captured_at", "payload", F.when(revisits, F.col("first")).cast("string").alias("refers_to"))

    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = iter(batches)
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        with new_file(folder, ".warc.gz") as (path, out):
            offset = 0
            for batch in (b for some in ([first], batches) for b in some):
                index = []
                for r in batch.itertuples(index=False):
                    page = None if pd.isna(r.page) else int(r.page)
                    data = record(page, r.url, r.captured_at, r.payload, None if r.refers_to is None else int(r.refers_to))
                    out.write(data)
                    index.append((r.url_key, r.captured_at, page, path, offset, len(data)))
                    offset += len(data)
                frame = pd.DataFrame(index, columns=["url_key", "captured_at", "page_id", "archive", "offset", "length"])
                yield frame.astype({"page_id": "Int64"})

    ordered = rows.sortWithinPartitions("url_key", "captured_at", "page_id").withColumn("page", F.col("page_id").cast("string"))
    return cut_lineage(pages.sparkSession, ordered.mapInPandas(work, INDEX))[0]  # once: another run would write the archives again


def capture_histories(runs: DataFrame) -> DataFrame:
    """All captures read back from their archives in global order, with the columns of ``HISTORY``.

    Order: URL key, capture time, page (without an id first). Partitions follow
    each other in this order too. Damaged records raise an error.
    """
    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices: dict[str, list] = {}
        for batch in batches:
            for key, at, page, archive, offset, length in batch.itertuples(index=False):
                page = -(1 << 63) if page is None else int(page)
                slices.setdefault(archive, []).append((key.encode(), at, page, archive, offset, length))
        for run in slices.values():
            run.sort()  # a shuffle may deliver a run's blocks in any order; sorted ones cost one pass
        files, rows = lru_cache(64)(open_file), []
        columns = [c.split()[0] for c in HISTORY.split(", ")]
        frame = lambda: pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
        for key, at, page, archive, offset, length in merge_runs(list(slices.values())):
            found = parse_record(files(archive).read_at(length, offset))
            rows.append((key.decode(), at, None if page == -(1 << 63) else page, archive, offset, length, *found.values()))
            if len(rows) == 5000:
                yield frame()
                rows.clear()
        if rows:
            yield frame()

    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id").withColumn("page_id", F.col("page_id").cast("string"))
    return ranges.mapInPandas(work, HISTORY)


def archived_captures(pages: DataFrame) -> DataFrame:
    """Archives all pages below the shared folder and returns their capture histories."""
    return capture_histories(write_archives(pages, new_workspace(pages.sparkSession, "captures")))
