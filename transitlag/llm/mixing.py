"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight. A target above
the source's own size means that documents repeat: each is taken a whole
number of times for certain, and the rest of the target is a fixed-size
random sample. In it, a document's inclusion probability is proportional to
its number of words, and the expected words add up to the sample's size.
Documents are ranked by the odds of a uniform draw divided by the odds of that
probability, and taken in that order until the words are used up.

Cumulative sums never gather a source in one task. Ranks are first summed in
bins; only the one bin in which a source's target is reached is put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlag.llm.text import uniform, words
from transitlag.session import bounded_broadcast, cut_lineage

#: Bins of the rank scale per source.
BINS = 8192


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_copies: float) -> DataFrame:
    """Target words per source: ``(source, source_size, target)``.

    ``sizes`` has ``(source, source_size)``. Sources in code point order, null
    last, take ``weights`` in turn and share ``budget`` times the total size. A
    target stops at ``max_copies`` times its source's size; what exceeds it is
    shared again among the others by weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    w = F.get(F.array(*[F.lit(float(x)) for x in weights]), (turn % len(weights)).cast("int"))
    s = sizes.select("source", "source_size", w.alias("w"), (F.col("source_size") * max_copies).alias("most"))
    # In order of how soon they fill up, every source knows the level that the
    # words left by fuller ones allow; sources that fill up below it are full.
    order = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * budget
    s = s.withColumn("level", (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("w").over(after))
    s = s.withColumn("free", F.col("most") > F.col("w") * F.col("level"))
    level = F.min(F.when(F.col("free"), F.struct(F.col("most") / F.col("w"), "level"))).over(everything)["level"]
    target = F.when(F.col("free"), F.least(F.col("w") * level, F.col("most"))).otherwise(F.col("most"))
    return s.select("source", "source_size", target.alias("target"))


def _rank(draw: Column, chance: Column) -> Column:
    """Pareto rank, mapped from (0, inf) to (0, 1): odds of the draw over odds of inclusion."""
    odds = draw / (1 - draw) * (1 - chance) / chance
    return F.when(chance > 0, odds / (1 + odds))


def _chances_per_word(sizes: DataFrame) -> DataFrame:
    """``(at, per_word)``: what a source's inclusion probabilities are as a multiple of the document's words.

    ``sizes`` has ``(source, size, left)``, a row per document and the words its
    source's sample is to have, fewer than there are. Documents whose probability
    would exceed 1 are certain; the others share the words that these leave.
    """
    by_size = sizes.groupBy("source", "size").agg(F.count("*").alias("n"), F.first("left").alias("left"))
    order = Window.partitionBy("source").orderBy(F.desc("size"))
    longer = F.coalesce(F.sum(F.col("n") * F.col("size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    squares = F.sum(F.col("n") * F.col("size").cast("double") * F.col("size")).over(order.rowsBetween(0, Window.unboundedFollowing))
    shares = by_size.withColumn("per_word", (F.col("left") - longer) / squares).where("per_word * size <= 1")
    return shares.groupBy(F.col("source").alias("at")).agg(F.max(F.struct("size", "per_word"))["per_word"].alias("per_word"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix: ``(row, size, source_size, target, copies)``.

    ``row`` is the input row as a struct, so extra columns cannot clash. ``size``
    counts words (null text: 0); ``copies`` is a whole number of at most
    ``max_copies``. Each source's words come within about one small document of
    its target: the sample stops below it, and the one remaining document that
    best fits the gap is added. Long documents are likelier to be drawn than short
    ones, in proportion to their words. The draw depends on ``doc_id`` and ``seed``
    alone, so reruns agree and repeated rows share one fate. A null source is a
    source of its own; an empty table gives an empty mix.
    """
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col("source").alias("source"),
        F.size(words(F.col("text"))).cast("long").alias("size"),
        uniform(F.col("doc_id"), seed).alias("draw"),
    )
    spark = docs.sparkSession
    # The texts are read once for their sizes; every step below uses this narrow table.
    small, _ = cut_lineage(spark, sized.select("source", "size", "draw"))
    totals = small.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = (
        source_targets(totals, weights, budget, max_copies)
        .withColumn("whole", F.floor(ratio + 1e-12))
        .withColumn("left", F.greatest(ratio - F.col("whole"), F.lit(0.0)) * F.col("source_size"))
    )
    targets, _ = cut_lineage(spark, targets.withColumnRenamed("source", "of"))

    def with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        return left.join(bounded_broadcast(right), left["source"].eqNullSafe(right["of"]), how).drop("of")

    shares = _chances_per_word(with_source(small, targets.select("of", "left")).where("left > 0 and size > 0"))
    targets, _ = cut_lineage(spark, targets.join(shares, F.col("of").eqNullSafe(F.col("at")), "left").drop("at"))
    # Without a share, nothing is left to draw, or rounding leaves every document certain.
    per_word = F.coalesce("per_word", F.when(F.col("left") > 0, 1.0).otherwise(0.0))
    rank = _rank(F.col("draw"), F.least(per_word * F.col("size"), F.lit(1.0)))
    ranked = with_source(small, targets.select("of", "per_word", "left")).where("left > 0 and size > 0")
    ranked = ranked.withColumn("rank", rank)
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * BINS))
    by_bin = ranked.groupBy("source", "bin").agg(F.sum("size").alias("in_bin"), F.first("left").alias("left"))
    up_to = F.sum("in_bin").over(Window.partitionBy("source").orderBy("bin"))
    last_bin = (
        by_bin.withColumn("up_to", up_to)
        .where("up_to > left")
        .groupBy(F.col("source").alias("of"))
        .agg(F.min(F.struct("bin", (F.col("up_to") - F.col("in_bin")).alias("below"))).alias("x"))
        .select("of", F.col("x.bin").alias("last_bin"), F.col("x.below").alias("below"))
    )
    inside = with_source(ranked, last_bin).where("bin = last_bin")
    so_far = F.col("below") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    cut, _ = cut_lineage(spark, (
        inside.withColumn("so_far", so_far)
        .groupBy(F.col("source").alias("of"))
        .agg(
            F.max(F.when(F.col("so_far") <= F.col("left"), F.col("rank"))).alias("last_rank"),
            F.max(F.when(F.col("so_far") <= F.col("left"), F.col("so_far"))).alias("reached"),
            F.first("below").alias("below"), F.first("last_bin").alias("last_bin"), F.first("left").alias("left"),
        )
        .select(
            "of",
            F.coalesce("last_rank", F.col("last_bin") / BINS).alias("last_rank"),
            (F.col("left") - F.coalesce("reached", "below")).alias("gap"),
        )
    ))
    misfit = F.abs(F.col("size") - F.col("gap"))
    filler = (
        with_source(ranked, cut)
        .where((F.col("rank") > F.col("last_rank")) & (misfit < F.col("gap")))
        .groupBy(F.col("source").alias("of"))
        .agg(F.min(F.struct(misfit.alias("misfit"), "rank"))["rank"].alias("filler"))
    )
    cuts = cut.select("of", "last_rank").join(filler.withColumnRenamed("of", "also"), F.col("of").eqNullSafe(F.col("also")), "left")
    plan, _ = cut_lineage(spark, targets.join(cuts.select(F.col("of").alias("at"), "last_rank", "filler"), F.col("of").eqNullSafe(F.col("at")), "left").drop("at"))
    # A source without a cut has its whole sample size left over or none at all.
    drawn = F.coalesce((rank <= F.col("last_rank")) | (rank == F.col("filler")), rank <= F.col("last_rank"), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + drawn.cast("long")).otherwise(F.lit(0))
    return with_source(sized, plan).select("row", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the input's columns, each document repeated as often as it is taken."""
    mix = mix_sources(docs, **options).where("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
