"""Whitened vectors against NumPy's decomposition of all centred vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import queries
from reelstats.llm.whitening import fixed_point, whiten


def check(found: list, vectors: dict[int, list[int]], components: int):
    ids, x = list(vectors), np.array(list(vectors.values()), dtype=object)
    n, sums = len(x), x.sum(axis=0)
    exact = x * n - sums
    centred = (exact / n).astype(float)
    _, spread, axes = np.linalg.svd(centred, full_matrices=False)
    expected = (centred @ axes.T / spread * np.sqrt(n))[:, :components]
    shares = spread**2 / (spread**2).sum()
    rows = {(r[0], r.component): r for r in found}
    assert len(rows) == len(found) == n * components
    signs = np.sign([rows[ids[0], k + 1].whitened * expected[0, k] for k in range(components)])
    for i, vec_id in enumerate(ids):
        for k in range(components):
            row = rows[vec_id, k + 1]
            assert (row.n, row.deviation) == (n, (exact[i] ** 2).sum())
            assert row.whitened == pytest.approx(signs[k] * expected[i, k], abs=1e-8)
            assert row.explained == pytest.approx(shares[k], rel=1e-9)
            assert row.identity_error < 1e-9


def test_whitening_equals_numpy_on_stretched_vectors(spark):
    draw = np.random.default_rng(3)
    stretched = draw.normal(size=(400, 6)) * [1e6, 1e4, 300, 200, 90, 40] @ np.linalg.qr(draw.normal(size=(6, 6)))[0]
    vectors = {i: [int(c) + 10**12 for c in row] for i, row in enumerate(stretched)}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(-1, None, "x")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, component string").repartition(4)
    check(whiten(df, "vec_id", "vector", components=5).collect(), vectors, 5)


def test_directions_without_variance_are_null(spark):
    draw = np.random.default_rng(4)
    pairs = draw.integers(-1000, 1000, size=(50, 2)).tolist()
    df = spark.createDataFrame([(i, [a, b, a + b, 7]) for i, (a, b) in enumerate(pairs)], "id int, v array<long>")
    found = whiten(df, "id", "v").collect()
    assert len(found) == 200
    assert all((r.whitened is None) == (r.component > 2) for r in found)
    assert found[0].identity_error < 1e-9
    same = whiten(df.select("id", F.array(F.lit(5).cast("long")).alias("v")), "id", "v").collect()
    assert {(r.component, r.deviation, r.whitened) for r in same} == {(1, 0, None)}


def test_deviation_beyond_64_bits_is_null(spark):
    df = spark.createDataFrame([(1, [0, 1]), (2, [1 << 40, 1]), (3, [5, 2])], "id int, v array<long>")
    assert {r.deviation for r in whiten(df, "id", "v").collect()} == {None}


def test_unusable_vectors_and_no_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("inf")])]
    df = spark.createDataFrame(rows, "id int, v array<float>").select("id", fixed_point(F.col("v")).alias("v"))
    assert [tuple(r) for r in df.where("v is not null").collect()] == [(1, [1_000_032, 999_999])]
    assert whiten(df.where("id = 2"), "id", "v").count() == 0


def test_whitened_embeddings(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    vectors = {r.vec_id: [int(np.floor(64 * float(c))) + 1_000_000 for c in r.embedding] for r in table}
    check(queries.whitened_embeddings(spark, sf0001).collect(), vectors, 32)
