"""The text operators against brute-force versions, on small rows with nulls, repeats, ties and odd characters."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from transitlag.llm import lines, mixing, passages, quality, search, simhash
from transitlag.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, row string, size int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts(n: int = 60) -> list:
    pick = random.Random(3)
    vocabulary = ["the", "of", "und", "la", "x|y", "#a", "é", "中文", "A", "b", "c1"]
    passage = " ".join(pick.choice(vocabulary) + str(i) for i in range(45))
    out = [None, "", " \n\t ", "a", "one two", "\x0b\x00 z", "word " * 3000]
    for i in range(n):
        text = " ".join(pick.choice(vocabulary) + pick.choice(["", "\n", str(pick.randrange(50))]) for _ in range(pick.randrange(90)))
        out.append(text + (" " + passage if i % 7 == 0 else ""))
    return out + out[-5:] + [out[-1] + " more"]


@pytest.fixture(scope="module")
def rows():
    found = [(i, t, ["en", "de", None, "xx"][i % 4], [None, "a", "b", "é"][i % 4], "clash", 1) for i, t in enumerate(texts())]
    return [*found, found[-1], (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(found) -> list:
    return sorted((tuple(r) for r in found), key=repr)


def test_quality_measures(docs, rows):
    def measure(text):
        w = WORDS.findall(text or "")
        windows = collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        full = [x for x in (text or "").split("\n") if WORDS.search(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(covered)

    judged = quality.judge_quality(docs)
    got = judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert bag(got) == bag((r[0], *measure(r[1])) for r in rows)
    assert not judged.where("base_failed AND kept").count()
    assert quality.quality_documents(docs).columns == docs.columns


def test_quality_sets_symbol_tables_apart(spark):
    prose = [(i, "The house of the man is in the town and that was with the sea for a day to see. " * 6 + f"{i} " * 3, "en") for i in range(30)]
    listing = (99, " ".join(f"k{i}###%%% |" for i in range(200)), "en")
    # Each made-up prose text repeats itself; only the comparison with the language is of interest here.
    judged = quality.judge_quality(spark.createDataFrame([*prose, listing], "doc_id long, text string, lang string"), max_repeated_percent=100)
    assert {r.doc_id for r in judged.where("NOT kept").select("row.doc_id").collect()} == {99}


def test_mix_comes_near_its_targets_and_repeats(docs):
    mix = mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
    got = mix.collect()
    assert bag(got) == bag(mixing.mix_sources(docs.repartition(5)).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect())
    assert all(0 <= r.copies <= 2 for r in got)
    by = collections.defaultdict(list)
    for r in got:
        by[r.source].append(r)
    total = sum(rs[0].source_size for rs in by.values())
    assert sum(rs[0].target for rs in by.values()) == pytest.approx(1.5 * total)
    for rs in by.values():
        assert abs(sum(r.size * r.copies for r in rs) - rs[0].target) <= max(r.size for r in rs)


def test_longer_documents_are_drawn_more_often(spark):
    docs = [(i, "a", "w " * (4 if i % 2 else 16)) for i in range(2000)] + [(2000, "a", "w " * 1000)]
    mix = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string"), budget=6000 / 21000)
    taken = collections.Counter(r["size"] for r in mix.where("copies > 0").select("size").collect())
    # 5000 words are left beside the one that is certain; 5000 / (1000 * 4**2 + 1000 * 16**2) for each word of a document.
    assert taken[1000] == 1 and taken[4] == pytest.approx(74, abs=25) and taken[16] == pytest.approx(294, abs=25)


def test_excess_over_the_most_copies_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, [3, 1, 2], 1.5, 2.0).collect()}
    assert got["a"] == 20 and got["b"] == pytest.approx(295 / 3) and got[None] == pytest.approx(590 / 3)


def test_fingerprints_and_groups(docs, rows):
    def fingerprint(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = WORDS.findall(low)
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    least = collections.defaultdict(lambda: 1 << 60)
    for g, r in zip(group, rows):
        least[g] = min(least[g], 1 << 60 if r[0] is None else r[0])
    want = bag((r[0], p - (p >> 63 << 64), None if least[g] == 1 << 60 else least[g]) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(docs)
    assert bag(found.select("doc_id", "fingerprint", "component_id").collect()) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_near_copies_without_ids_leave_one(spark):
    base = " ".join(f"w{i}" for i in range(300))
    prints = {t: simhash.fingerprint(t.encode(), 3) for t in [base, *(f"{base} x{i}" for i in range(50))]}
    near = next(t for t, p in prints.items() if 1 <= ((p ^ prints[base]) & (1 << 64) - 1).bit_count() <= 3)
    docs = spark.createDataFrame([(None, base), (None, near), (None, "something else"), (4, "with an id")], "doc_id long, text string")
    kept = [r.text for r in simhash.without_near_duplicates(docs).collect()]
    assert len(kept) == 3 and len({base, near} & set(kept)) == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 200), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200}


@pytest.mark.parametrize("shard", [500, 1 << 24])
def test_repeated_passages(docs, rows, shard, monkeypatch):
    monkeypatch.setattr(passages, "SHARD", shard)
    words = [WORDS.findall(r[1] or "") for r in rows]
    seen = collections.Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = []
    for r, w in zip(rows, words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((r[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = passages.remove_repeated_passages(docs).withColumn("kept", F.col("kept").cast("string")).collect()
    assert bag(got) == bag(want)


def test_edit_distance_and_segments():
    def distance(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
            last = row
        return last[-1]

    pick = random.Random(1)
    for _ in range(3000):
        a = "".join(pick.choice("ab") for _ in range(pick.randrange(14)))
        b = list(a)
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(b) + 1)
            b[at : at + pick.randrange(2)] = pick.choice(["", "a", "b", "c"])
        short, long = sorted((a, "".join(b)), key=len)
        most = pick.randrange(4)
        near = distance(short, long) <= most
        assert lines.within(short, long, most) == near
        if near and len(short) > most:
            held = {(len(short), i, short[at : at + n]) for i, (at, n) in enumerate(lines.segments(len(short), most + 1))}
            assert any((o, i, long[at : at + n]) in held for o, i, at, n in lines.probes(len(long), most))


def test_near_lines_are_all_pairs_within_the_edits(spark):
    pick = random.Random(5)
    base = "".join(pick.choice("abcdé中😀 ") for _ in range(30))
    found = {base, "ab", ""}
    while len(found) < 120:  # a chain of edits, so lines are near, almost near and far
        line = list(pick.choice(sorted(x for x in found if len(x) > 20)))
        at = pick.randrange(len(line))
        line[at : at + pick.randrange(2)] = pick.choice(["", "x", "yz"])
        found.add("".join(line))
    table = [(xxhash.xxh3_64_intdigest(x) >> 1, x) for x in sorted(found)]
    got = lines.near_lines(spark.createDataFrame([*table, table[3], (7, None)], "line long, text string")).collect()
    want = [(min(a, b), max(a, b)) for i, (a, x) in enumerate(table) for b, y in table[:i] if len(x) > 2 < len(y) and lines.within(x, y, 2)]
    assert len(want) > 50
    assert bag(got) == bag(want)


def test_repeats_of_near_lines_do_not_meet(spark, monkeypatch):
    keys, given = lines._substring_keys, []
    monkeypatch.setattr(lines, "_substring_keys", lambda rows, *rest: given.append(rows.count()) or keys(rows, *rest))
    table = [(1, "the first line of some length"), (2, "the first lime of some length")] * 50
    got = lines.near_lines(spark.createDataFrame(table, "line long, text string").repartition(5)).collect()
    assert bag(got) == [(1, 2)] and given == [2, 2]


def test_later_lines_go(spark):
    a, near, other = "the first line of some length", "the first lime of some length!", "another line that is long enough"
    docs = [(1, f"{a}\nshort\n{a}"), (2, f"{near}\n{other}\nshort"), (3, other), (4, None), (None, a), (5, "")]
    got = lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    want = [(1, f"{a}\nshort", 3, 1), (2, other, 3, 2), (3, "", 1, 1), (4, None, 0, 0), (None, "", 1, 1), (5, "", 0, 0)]
    assert bag(got.select("row.doc_id", "text", "n_lines", "n_removed").collect()) == bag(want)


def test_short_lines_go_only_for_equal_ones(spark):
    docs = [(1, "Menu\n\n Menu \nMenus"), (2, "\nMenu\n \nMens\n-"), (3, "-\nmenu")]
    got = lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    want = [(1, "Menu\n\nMenus", 3, 1), (2, "\n \nMens\n-", 3, 1), (3, "menu", 2, 1)]
    assert bag(got.select("row.doc_id", "text", "n_lines", "n_removed").collect()) == bag(want)


@pytest.mark.parametrize("shard,block", [(700, 2), (1 << 24, 64)])
def test_search_equals_scoring_everything(docs, rows, shard, block, monkeypatch):
    monkeypatch.setattr(search, "SHARD", shard)
    monkeypatch.setattr(search, "BLOCK", block)
    counts = [collections.Counter((r[1] or "").encode().lower().split()) for r in rows]
    held = collections.Counter(w for c in counts for w in c)
    mean = sum(c.total() for c in counts) / len(rows)
    got = search.search(docs, docs.where("doc_id % 10 = 0").select(F.col("doc_id").alias("query_id"), "text"), k=5).collect()
    want = []
    for query in range(0, len(rows) - 2, 10):
        scores = []
        for r, c in zip(rows, counts):
            scores.append(sum(n * np.log(1 + (len(rows) - held[w] + 0.5) / (held[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
                              for w, n in counts[query].items() if w in c))
        want += [(query, k, s) for k, s in enumerate(sorted((s for s in scores if s > 0), reverse=True)[:5], 1)]
    got = sorted((r.query_id, r["rank"], r.score) for r in got)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], abs=1e-4)


def test_queries_scored_together_find_what_each_finds_alone(monkeypatch):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{n}" for n in draw.zipf(1.3, 60) % 500).encode() for _ in range(400)]
    index = search.ShardIndex(texts, 60)
    asked = [search._terms(t) for t in texts[:30]]
    query = np.repeat(np.arange(30), [len(t) for t, _ in asked])
    terms, weights = (np.concatenate(c) for c in zip(*asked))

    def found(*given):
        return sorted((int(q), int(d), round(float(s), 6)) for q, d, s in zip(*index.search(*given)))

    together = found(query, terms, weights, 5, np.zeros(30))
    alone = [(q, d, s) for q in range(30) for _, d, s in found(query[query == q] * 0, terms[query == q], weights[query == q], 5, np.zeros(1))]
    assert together == alone and {q for q, _, _ in together} == set(range(30))
    monkeypatch.setattr(search, "CELLS", 1000)
    assert found(query, terms, weights, 5, np.zeros(30)) == together


def test_empty_tables(empty):
    for found in (quality.judge_quality(empty), mixing.mix_sources(empty), simhash.near_duplicates(empty), simhash.without_near_duplicates(empty),
                  passages.remove_repeated_passages(empty), lines.remove_repeated_lines(empty),
                  search.search(empty, empty.select(F.col("doc_id").alias("query_id"), "text"))):
        assert found.count() == 0
