"""Language identification: accuracy on texts that were not learned, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from transitlag.llm import languages
from transitlag.llm.languages import grams, letters, predict_held_out

SCHEMA = "doc_id long, text string, lang string, score string"
# Made-up syllables of three made-up languages.
SYLLABLES = {"aa": ["ka", "no", "mi", "tu"], "bb": ["sch", "ein", "ung", "der"], "cc": ["жи", "ло", "ка", "ра"]}


def rows(count):
    draw = random.Random(1)
    for i in range(count):
        lang = draw.choice(["aa", "aa", "aa", "bb", "cc"])
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(draw.randint(4, 40))]
        yield i, " ".join(words).capitalize() + ".", lang, "x"


def test_held_out_accuracy(spark):
    docs = list(rows(400))
    found = predict_held_out(spark.createDataFrame(docs, SCHEMA), F.col("doc_id") % 4 == 2).collect()
    right = [r.lang_pred == r.row.lang for r in found if r.held_out]
    assert len(found) == 400 and len(right) == 100 and sum(right) >= 99
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    odd = [(1000, None, "aa", None), (1001, "", None, None), (1002, "12 + ² = ?", "bb", None), (1003, "einung", None, None), (None, "kano", "aa", None)]
    docs = spark.createDataFrame(list(rows(100)) + odd, SCHEMA)
    found = {r.row.doc_id: (r.lang_pred, r.score) for r in predict_held_out(docs, F.lit(False)).collect()}
    assert found[1000] == found[1001] == found[1002] == ("und", 0.0)
    assert found[1003][0] == "bb" and found[None][0] == "aa"
    assert predict_held_out(docs.limit(0), F.lit(False)).count() == 0
    # Nothing to learn from.
    assert {r.lang_pred for r in predict_held_out(docs, F.lit(True)).collect()} == {"und"}


def test_long_texts_are_cut_without_loss(monkeypatch):
    text = letters("Der Schein trügt, und die Ordnung auch. " * 5)
    whole = np.sort(np.concatenate(list(grams(text))))
    assert len(whole) == sum(len(text) - n for n in range(4))
    for size in (1, 7, len(text) - 1):
        monkeypatch.setattr(languages, "STRETCH", size)
        assert (np.sort(np.concatenate(list(grams(text)))) == whole).all()
