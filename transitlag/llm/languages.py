"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a space. Every run of one
to four characters is hashed into a fixed number of buckets. Learning counts the
buckets of each language; a prediction adds up the logarithms of their shares. The
table of logarithms has a fixed size for each language and is broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlag.llm.text import uniform

BUCKETS = 1 << 16
LONGEST = 4
#: Characters handled at once, n-grams scored at once, and languages that a model may hold (half a megabyte each).
STRETCH, SCORED, LANGUAGES = 1 << 20, 1 << 20, 500
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The text in lower case with single spaces for all that is no letter; empty without letters."""
    plain = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {plain} " if any(map(str.isalpha, plain)) else ""


def grams(plain: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, in pieces of bounded size."""
    codes = np.frombuffer(plain.encode("utf-32-le"), "<u4").astype(np.uint64)
    for at in range(0, len(codes), STRETCH):
        part = codes[at : at + STRETCH + LONGEST - 1]
        mixed = part
        for n in range(1, min(LONGEST, len(part)) + 1):
            if n > 1:
                mixed = mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + part[n - 1 :]
            # The top bits of a product with an odd number depend on all bits of the other factor.
            yield ((mixed[:STRETCH] + np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Learned languages, and the logarithms of their shares of texts and of each bucket."""

    names: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters or languages."""
        totals = np.repeat(self.prior[:, None], len(texts), axis=1)
        known = np.zeros(len(texts), bool)
        held, rows, size = [], [], 0

        def add():
            starts = np.cumsum([0, *map(len, held[:-1])])
            for total, weight in zip(totals, self.weights):
                np.add.at(total, rows, np.add.reduceat(weight[np.concatenate(held)], starts))

        for i, text in enumerate(texts):
            plain = letters(text)
            known[i] = bool(plain and self.names)
            for buckets in grams(plain) if known[i] else ():
                held.append(buckets)
                rows.append(i)
                size += len(buckets)
                if size >= SCORED:
                    add()
                    held, rows, size = [], [], 0
        if held:
            add()
        for i in range(len(texts)):
            if known[i]:
                best = int(totals[:, i].argmax())
                yield self.names[best], float(1 / np.exp(totals[:, i] - totals[best, i]).sum())
            else:
                yield UNKNOWN, 0.0


def learn_languages(docs: DataFrame, per_language: int = 50_000, smoothing: float = 0.1) -> Model:
    """A model of the languages in ``(doc_id, text, lang)``, from about ``per_language`` whole texts of each at most.

    Texts are drawn by a hash of ``doc_id``, so reruns agree; the shares of the
    languages count all rows. Rows without language or text are passed over.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().limit(LANGUAGES + 1).collect()}
    if len(sizes) > LANGUAGES:
        raise ValueError(f"more than {LANGUAGES} languages; is `lang` a language code?")
    if not sizes:
        return Model([], np.zeros(0), np.zeros((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    drawn = docs.where(F.coalesce(uniform(F.col("doc_id"), 11), F.lit(0.5)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in grams(letters(text.as_py())):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        for lang, counts in seen.items():
            full = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(full), pa.string()), pa.array(full), pa.array(counts[full])], ["lang", "bucket", "n"])

    counted = drawn.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    found = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sizes)
    table = np.full((len(names), BUCKETS), smoothing)
    table[np.searchsorted(names, found["lang"].to_numpy(str)), found["bucket"]] += found["n"]
    return Model(names, np.log([sizes[n] / sum(sizes.values()) for n in names]), np.log(table / table.sum(1, keepdims=True)))


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` as the struct ``row``, with ``lang_pred`` and its probability ``score``.

    Only ``text`` is read. Null texts and texts without letters are ``und`` with
    score 0. Equal probabilities go to the first language in the order of names.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame(list(held.value.predict(texts.tolist())), columns=["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), predict("text").alias("p")).select("row", "p.lang_pred", "p.score")


def predict_held_out(docs: DataFrame, held_out: Column, **options) -> DataFrame:
    """Learns from the rows that are not ``held_out`` and predicts all: ``(row, held_out, lang_pred, score)``."""
    model = learn_languages(docs.where(~held_out), **options)
    found = identify_languages(docs.withColumn("_held_out", held_out), model)
    return found.select(F.col("row").dropFields("_held_out").alias("row"), F.col("row._held_out").alias("held_out"), "lang_pred", "score")
