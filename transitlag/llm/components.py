"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlag.session import cut_lineage, remove_own_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach: ``(node, root)``, for every node of ``(a, b)`` links.

    Large-star and small-star steps by turns: each node's larger, then its
    smaller neighbours move to the least node among them, until every node
    hangs on its root. The number of links never grows and that of rounds is
    logarithmic. Neighbourhoods are only reduced to their least member, never
    gathered. Links with a null end are ignored; links to oneself give a node
    without company.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a IS NOT NULL AND a = a AND b IS NOT NULL")
    edges, folder = cut_lineage(spark, edges.distinct())
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    edges = edges.where("a != b")
    folders, before = [folder], None
    while True:
        # Large star: all neighbours count, the larger ones move.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        moved = edges.join(least, edges["b"] == least["n"]).select("a", F.col("m").alias("b"))
        # Small star: only smaller neighbours count; they and the node move.
        least = moved.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        near = moved.join(least, moved["a"] == least["n"])
        stars = near.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges, folder = cut_lineage(spark, stars.select("e.*").where("a != b").distinct())
        folders.append(folder)
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots).unionByName(alone)
    result, _ = cut_lineage(spark, found.groupBy("node").agg(F.min("root").alias("root")))
    for folder in folders:
        remove_own_folder(spark, folder)
    return result
