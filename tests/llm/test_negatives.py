"""Hard negatives against a full ranking of all rows."""

import random

import pytest
from pyspark.sql import functions as F

from transitlag.llm import negatives
from transitlag.llm.negatives import mine_hard_negatives

SCHEMA = "id long, label int, vector array<long>, score string"


def ranked(rows, positives=5, most=5):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and None not in r[2]]
    answer = []
    for i, (anchor, label, vector, _) in enumerate(rows):
        if anchor % 10:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, v)), n, m) for j, (n, m, v, _) in enumerate(rows) if j != i)
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            fit = [o for o in others if o[2] != label and 80 * -score <= 100 * -o[0] <= 100 * -score][:most]
            answer += [(anchor, positive, at + 1, n, -score, -s) for at, (s, n, _) in enumerate(fit)]
    return sorted(answer)


@pytest.mark.parametrize("size", [3, 2**28])
def test_equals_full_ranking(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "ROWS", 16)
    monkeypatch.setattr(negatives, "ANCHORS", 3)
    draw = random.Random(size)
    rows = [(i, draw.randint(0, 2), [draw.randint(-size, 3 * size) for _ in range(4)], "x") for i in range(240)]
    # A common vector, many ties, and rows that take no part.
    rows += [(i, i % 3, [size, size, size, size], None) for i in range(240, 400)]
    rows += [(401, None, [1, 1, 1, 1], ""), (402, 1, None, ""), (403, 1, [1, None, 1, 1], ""), (404, 1, [], ""), (None, 1, [1, 1, 1, 1], "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == ranked(rows)


def test_without_rows_or_partners(spark):
    rows = spark.createDataFrame([(10, 1, [1, 2], "")], SCHEMA)
    assert mine_hard_negatives(rows, F.col("id") % 10 == 0).count() == 0
    assert mine_hard_negatives(rows.limit(0), F.col("id") % 10 == 0).count() == 0
