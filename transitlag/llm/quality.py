"""Quality rules: text measures and the divergence of a text from its language.

A document is compared with the average of its language in two histograms:
kinds of characters, and common words. The Jensen-Shannon distance (0: alike, 1:
nothing in common) tells prose from tables, listings, markup, keyword lists and
text in another language. Short texts say too little for such a comparison and
are left alone. Everything is built from Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlag.llm.text import SPACES, without, words
from transitlag.session import cut_lineage

SYMBOLS = "#*$%&|<>"
DIGITS = "0123456789"
PUNCTUATION = ".,;:!?'\"()-"
#: Very common words of each language that has a reference.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "with", "was"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
LISTED = list(dict.fromkeys(w for ws in COMMON_WORDS.values() for w in ws))

#: Length of the word windows whose repetition counts against a text.
WINDOW = 5


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def _sized(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return (F.length(text) - F.length(without(text, characters))).cast("long")


def _histograms(lang: Column, words: Column, listed: Column, measures: Column) -> tuple[Column, Column]:
    """Counts of each kind of character, and of each common word of the text's language and all others."""
    m = measures
    letters = m["word_chars"] - m["n_digits"] - m["n_punctuation"] - m["n_symbols"]
    kinds = F.array(m["n_spaces"], m["n_digits"], m["n_punctuation"], m["n_symbols"], letters)
    own = reduce(lambda c, x: c.when(lang == x[0], F.array(*map(F.lit, x[1]))), COMMON_WORDS.items(), F.when(lang.isNull(), None))
    counts = F.transform(own, lambda w: F.size(F.filter(listed, lambda x: x == w)).cast("long"))
    return kinds, F.concat(counts, F.array(F.size(words) - _total(counts)))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of counts or shares; null if either is all zero."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: F.struct(a.cast("double").alias("a"), b.cast("double").alias("b")))
    sums = F.aggregate(both, F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("b")),
                       lambda s, x: F.struct((s["a"] + x["a"]).alias("a"), (s["b"] + x["b"]).alias("b")))
    share = lambda x, s: F.struct((x["a"] / F.nullif(s["a"], F.lit(0.0))).alias("a"), (x["b"] / F.nullif(s["b"], F.lit(0.0))).alias("b"))
    # The sums go through a one-element array, so that they are worked out once and not per entry.
    shares = F.flatten(F.transform(F.array(F.struct(both.alias("x"), sums.alias("s"))),
                                   lambda o: F.transform(o["x"], lambda x: share(x, o["s"]))))
    terms = F.transform(shares, lambda s: part(s["a"], (s["a"] + s["b"]) / 2) + part(s["b"], (s["a"] + s["b"]) / 2))
    return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """Average histograms per language: ``(language, characters_ref, common_ref)``.

    ``measured`` has ``(lang, characters, common)``. Every document with a word
    counts alike, however long. At most one row per entry of ``COMMON_WORDS``.
    """
    size = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    texts = measured.where(F.col("lang").isin(list(COMMON_WORDS)) & (size(F.col("common")) > 0))
    texts = texts.select("lang", "characters", "common", size(F.col("characters")).alias("c"), size(F.col("common")).alias("w"))
    most = 1 + max(map(len, COMMON_WORDS.values()))
    means = lambda c, n, of: F.array(*[F.avg(F.get(c, F.lit(i)) / F.col(of)) for i in range(n)])
    return texts.groupBy(F.col("lang").alias("language")).agg(
        means("characters", 5, "c").alias("characters_ref"), means("common", most, "w").alias("common_ref"))


def _repeated_words(measured: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside windows of ``WINDOW`` words that occur twice or more in the text."""
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    d = measured.withColumn("windows", F.transform(starts, window))
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    # Only texts with a repeat have their windows sorted, so that equal ones meet.
    d = d.withColumn("sorted", F.when(again, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = lambda s, k: (F.get("sorted", k - 1)["h"] == s["h"]) | (F.get("sorted", k + 1)["h"] == s["h"])
    d = d.withColumn("found", F.sort_array(F.transform(F.filter("sorted", lambda s, k: F.coalesce(twice(s, k), F.lit(False))), lambda s: s["i"])))
    covered = F.transform("found", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("found", k + 1) - p, F.lit(WINDOW))).cast("long"))
    return d.withColumn("n_repeat_words", F.coalesce(_total(covered), F.lit(0).cast("long"))).drop("windows", "sorted", "found")


def judge_quality(
    docs: DataFrame,
    keep: Sequence[str] = ("*",),
    min_words: int = 10,
    max_repeated_percent: int = 20,
    compare_from_words: int = 80,
    max_distance: float = 0.2,
) -> DataFrame:
    """Measures and verdict for every document.

    Returns ``row`` (the columns to ``keep`` as a struct, so they cannot clash),
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``character_distance``, ``word_distance``,
    ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or over
    ``max_repeated_percent`` of its words in repeated windows. Of the others,
    those with at least ``compare_from_words`` words go when their distance to
    their language, the mean of both histograms', exceeds ``max_distance``. A null text has no words and fails; documents
    whose language is null or has no reference are judged by the base rules
    alone. Repeated rows are judged alike.
    """
    text = F.col("text")
    d = docs.select(F.struct(*keep).alias("row"), F.col("lang").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    d = d.withColumn("words", words(text)).withColumn("bare", without(text, SPACES))
    d = d.withColumn("listed", F.filter("words", lambda w: w.isin(LISTED)))
    d = d.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0))
    d = d.withColumn("m", F.struct(
        F.length("bare").cast("long").alias("word_chars"),
        (F.length("text") - F.length("bare")).cast("long").alias("n_spaces"),
        _sized(F.col("bare"), DIGITS).alias("n_digits"),
        _sized(F.col("bare"), PUNCTUATION).alias("n_punctuation"),
        _sized(F.col("bare"), SYMBOLS).alias("n_symbols"),
    ))
    characters, common = _histograms(F.col("lang"), F.col("words"), F.col("listed"), F.col("m"))
    # Written once: the references need all documents before any can be judged.
    measured, _ = cut_lineage(docs.sparkSession, _repeated_words(d).select(
        "row", "lang", F.size("words").cast("long").alias("n_words"), "m.word_chars", "m.n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", characters.alias("characters"), common.alias("common")))
    references = F.broadcast(language_references(measured))  # one row per listed language
    d = measured.join(references, F.col("lang") == F.col("language"), "left").select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        divergence(F.col("characters"), F.col("characters_ref")).alias("character_distance"),
        divergence(F.col("common"), F.col("common_ref")).alias("word_distance"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    distance = (F.col("character_distance") + F.col("word_distance")) / 2
    unlike = F.coalesce(distance > max_distance, F.lit(False)) & (F.col("n_words") >= compare_from_words)
    return d.withColumn("base_failed", failed).withColumn("kept", ~failed & ~unlike)


def quality_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, with the input's columns."""
    return judge_quality(docs, **options).where("kept").select("row.*")
