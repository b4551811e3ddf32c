"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are cut into blocks. Two that differ in at most ``d``
bits agree in all but ``d`` blocks, so they meet under one of the keys made of
the remaining blocks. Only those that meet are compared bit by bit. Equal
fingerprints count once, so a group of copies costs as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlag.llm.components import connected_components
from transitlag.session import cut_lineage

SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    ASCII letters count as lower case; bytes split at ASCII white space. A bit is
    set if it is set in over half the shingles' hashes. A text of fewer words is
    one shingle.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(row, fingerprint)`` per document; ``row`` is the input row as a struct. A null text has no words."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series([fingerprint(x, shingle) for x in t], dtype="int64")

    return docs.select(F.struct("*").alias("row"), of(F.col("text").cast("binary")).alias("fingerprint"))


def near_links(prints: DataFrame, max_distance: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints, ``a < b``, at most ``max_distance`` bits apart.

    ``prints`` has distinct values in ``fingerprint``. More blocks make longer and
    more numerous keys; there must be more blocks than ``max_distance``.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_distance):
        bits = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks]))
    met = prints.select("fingerprint", keys.alias("k", "key"))
    a, b = (met.select("k", "key", F.col("fingerprint").alias(x)) for x in "ab")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return a.join(b, ["k", "key"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Groups of near-duplicate documents: ``(doc_id, text_hash, fingerprint, component_id, root)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached through links
    of at most ``max_distance`` bits, the document's own included. Documents
    without words share fingerprint 0 and are linked like any other. Null ids are
    passed over for ``component_id``, which is null only in groups without an id.
    ``root``, a fingerprint, tells all groups apart.
    """
    prints = fingerprints(docs.select("doc_id", "text"), shingle)
    prints, _ = cut_lineage(docs.sparkSession, prints.select("row.doc_id", F.xxhash64("row.text").alias("text_hash"), "fingerprint"))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(first.select("fingerprint"), max_distance))
    groups = first.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = groups.groupBy(F.col("root").alias("of")).agg(F.min("first").alias("component_id"))
    labels = groups.join(least, F.col("root") == F.col("of")).select(F.col("fingerprint").alias("f"), "component_id", "root")
    return prints.join(labels, F.col("fingerprint") == F.col("f")).select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each group, that with the smallest ``doc_id``, with the input's columns.

    Documents without an id come last. Of rows that repeat the chosen ``doc_id``
    one stays, picked by its text's hash, so reruns agree.
    """
    groups = near_duplicates(docs, shingle, max_distance)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    chosen = groups.groupBy("root").agg(F.min(order).alias("c"))
    chosen = chosen.select(F.col("c.doc_id").alias("chosen"), F.col("c.text_hash").alias("chosen_text"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("d"), F.xxhash64("text").alias("h"))
    kept = rows.join(chosen, F.col("d").eqNullSafe(F.col("chosen")) & (F.col("h") == F.col("chosen_text")), "left_semi")
    return kept.dropDuplicates(["d", "h"]).select("row.*")
