"""Periodic runs against a search of every period at every place."""

import random

import numpy as np

from transitlag.llm.periods import collapse, common, periodic_runs, recompress, run_summary


def every_run(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(draw):
    """Words with periodic stretches that touch, overlap and contain each other."""
    words = []
    while draw.random() < 0.8:
        part = [draw.choice("abcd"[: draw.randint(1, 4)]).encode() for _ in range(draw.randint(1, 7))]
        words += part * draw.randint(1, 9) + part[: draw.randint(0, len(part))]
    return words * draw.choice([1, 1, 1, 5])


def test_runs_and_collapsed_words():
    draw = random.Random(3)
    for _ in range(150):
        texts = [made_up(draw) for _ in range(draw.randint(1, 8))]
        for words, (found, left) in zip(texts, collapse(texts)):
            runs = every_run(words)
            assert [tuple(r) for r in found.tolist()] == runs
            gone = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert left == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_common_length():
    draw = np.random.default_rng(5)
    for _ in range(50):
        symbols = np.append(np.tile(draw.integers(0, 3, 40), 3), 9)
        a, b = draw.integers(0, 121, (2, 200))
        a, b = a[a != b], b[a != b]
        expected = [next(k for k in range(121) if symbols[i + k] != symbols[j + k]) for i, j in zip(a, b)]
        assert common(recompress(symbols), a, b).tolist() == expected


def test_table_rows(spark):
    # Made-up texts: null, empty, white space alone, one long run, no run, a repeated row.
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "x y " * 5000), (5, "so it goes"), (5, "so it goes"), (None, "a b " * 6)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts], "doc_id long, text string, runs string")
    rows = sorted(periodic_runs(docs).collect(), key=str)
    assert len(rows) == len(texts)
    left = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in rows}
    assert left == {1: ("", []), 2: ("", []), 3: ("", []), 4: ("x y", [(0, 10000, 2)]), 5: ("so it goes", []), None: ("a b", [(0, 6, 1)])}
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_summary(periodic_runs(docs)).collect()}
    assert best[4] == (1, 0, 10000, 2, 5000000) and best[2] == (0, None, None, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_greatest_exponent_is_compared_exactly(spark):
    # As floating-point numbers both ratios are equal.
    runs = [(0, 4_000_000_005, 1_000_000_001), (5, 4_000_000_001, 1_000_000_000), (9, 4_000_000_001, 1_000_000_000)]
    found = spark.createDataFrame([(1, runs, "")], "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    assert run_summary(found).first().start == 5
