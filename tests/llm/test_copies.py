"""Near duplicates, fingerprints and repeated passages against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelstats.llm import minhash, simhash
from reelstats.llm.components import connected_components
from reelstats.llm.decontaminate import find_benchmark_passages
from reelstats.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"  # the last clashes with a result column


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(60)]
    texts += [f"{t}\n{passage}  {t}" for t in texts[:15]] + [t + " end" for t in texts[:20]] + [texts[30]] * 30
    found = [(i, t, "x") for i, t in enumerate(texts)]
    return [*found, (500, None, "x"), (501, "", None), (502, " \n", "x"), (3, found[3][1], "x"), (None, passage, "x")]


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_simhash_groups(spark, rows, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    low = {i: i + 32 for i in range(65, 91)}

    def fingerprint(text):
        w = words((text or "").translate(low))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]), seed=42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], p, least[g]) for r, p, g in zip(rows, prints, group)), key=str)
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((d, f % (1 << 64), c) for d, f, c in got), key=str) == want


def test_close_pairs_connect_a_dense_group_with_few_pairs():
    base = np.uint64(0x0F0F_1234_5678_9ABC)
    near = np.unique(np.array([base ^ np.uint64(1 << i | 1 << j) for i in range(40) for j in range(40)], dtype=np.uint64))
    u, v = simhash.close_pairs(near, near, 4)
    assert len(u) == len(near) - 1 and len(set(u.tolist()) | set(v.tolist())) == len(near)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("joined_partitions", ["true", "false"])
def test_repeated_passages(spark, rows, joined_partitions):
    last = 1 << 60
    first = {}
    for d, t, _ in rows:
        w = words(t)
        for i in range(len(w) - 12):
            key = tuple(w[i : i + 13])
            first[key] = min(first.get(key, last), last if d is None else d)
    want = []
    for d, t, _ in rows:
        w, gone = words(t), set()
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < (last if d is None else d):
                gone |= set(range(i, i + 13))
        want.append((d, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    # with partitions left apart, hash ranges reach a block out of order, as they do in large tables
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", joined_partitions)
    try:
        found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), block_bytes=2000).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = [(r.doc_id, r.n_words, r.n_removed, words(r.kept_text)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(r[2] for r in want)


def test_repeated_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("broadcast_runs", [1000, 0])
def test_benchmark_passages(spark, rows, broadcast_runs):
    text = next(t for _, t, _ in rows if len(words(t)) > 40)
    items = [("a", " ".join(words(text)[5:25]).upper()), ("b", " ".join(words(text)[20:24])), ("c", None), ("d", "?!"),
             ("e", "never seen"), ("f", words(text)[3] + " " + words(text)[4]), ("g", words(text)[9]), ("a2", " ".join(words(text)[5:25])), (None, " ".join(words(text)[30:40]))]

    def fold(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())

    want = {}
    for d, t, _ in rows:
        w, hit, names = fold(t), set(), set()
        for name, item in items:
            n = min(10, len(fold(item)))
            known = {tuple(fold(item)[i : i + n]) for i in range(len(fold(item)) - n + 1)} if n else set()
            found = [i for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in known]
            hit |= {i + k for i in found for k in range(n)}
            names |= {name} if found and name else set()
        want[d, t] = (len(w), hit, sorted(names))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in find_benchmark_passages(spark.createDataFrame(rows, SCHEMA), benchmark, broadcast_runs=broadcast_runs).collect():
        hits = r.benchmark_hits
        assert (hits.n_words, {i for a, b in hits.spans for i in range(a, b)}, hits["items"]) == want[r.doc_id, r.text]
    assert any(h for _, h, _ in want.values())


def test_fingerprint_likeness_is_close_to_the_shingles_shared(spark):
    draw = random.Random(5)
    base = [f"w{draw.randint(0, 10_000)}" for _ in range(600)]
    pairs = [(" ".join(base), " ".join(base[: 600 - cut] + [f"v{i}" for i in range(cut)])) for cut in range(0, 600, 40)]
    df = spark.createDataFrame([*pairs, ("", ""), ("a b", ""), ("a b", "a b"), (None, "")], "a string, b string")
    df = minhash.with_fingerprint(minhash.with_fingerprint(df, "a", "fa"), "b", "fb")
    got = df.withColumn("near", minhash.likeness(F.col("fa"), F.col("fb"))).collect()
    for r in got[:-4]:
        a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (r.a.split(), r.b.split()))
        assert abs(r.near - len(a & b) / len(a | b)) < 0.2
        assert len(r.fa) == minhash.BINS
    assert [r.near for r in got[-4:]] == [1.0, 0.0, 1.0, 1.0]


def test_texts_edited_by_the_next(spark):
    rows = [(1, "aaaa"), (5, "bbbbbb"), (9, "é"), (None, "cccc"), (7, ""), (5, "zz")]
    found = minhash.edited_by_next(spark.createDataFrame(rows, "id long, text string"), "id", "text", "text").collect()
    got = {(r.id, r.text): (r.edited_text, r.next_text) for r in found}
    assert got == {(9, "é"): ("é", ""), (7, ""): ("", "bbbbbb"), (5, "bbbbbb"): ("bbbaaa", "aaaa"),
                   (5, "zz"): ("za", "aaaa"), (1, "aaaa"): ("aaé", "é"), (None, "cccc"): ("cc", None)}


def test_benchmark_passages_of_repeated_words_long_texts_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "la " * 12 + "end"), (2, "x y"), (3, "la " * 12 + "end")], "item_id long, text string")
    long = "a " * 200_000 + "la " * 30 + "x.y " + "b " * 200_000
    docs = spark.createDataFrame([(long,), (long,), ("la " * 9,), ("x Y x y z",), (None,)], "text string")
    found = [r.benchmark_hits for r in find_benchmark_passages(docs, items).collect()]
    hits = sorted((h.n_words, [tuple(s) for s in h.spans], h["items"]) for h in found)
    repeated = (400_032, [(200_000, 200_032)], ["1", "2", "3"])
    assert hits == [(0, [], []), (5, [(0, 4)], ["2"]), (9, [], []), repeated, repeated]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert {r.benchmark_hits["items"] == [] for r in find_benchmark_passages(docs, items.limit(0)).collect()} == {True}
