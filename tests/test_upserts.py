"""Merges into stored tables: totals absorb batches once; catalogue lines replace rows."""

from __future__ import annotations

import pytest

from reelstats import operators as ops
from reelstats.operators.merge import TotalsStore
from reelstats.plans import upserts as U
from reelstats.session import new_output_dir
from tests.conftest import oracle_rows, rows_of


@pytest.mark.parametrize(
    "query,sql",
    [
        (U.movie_totals_upsert, U.MOVIE_TOTALS_UPSERT_SQL),
        (U.movie_catalog_upsert, U.MOVIE_CATALOG_UPSERT_SQL),
    ],
    ids=["movie_totals_upsert", "movie_catalog_upsert"],
)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert rows_of(query(spark, data_dir)) == oracle_rows(data_dir, sql)


SCHEMA = "user_id long, movie_id long, rating double, ts long"


def test_batch_applied_once(spark):
    # Made-up ratings.
    store = TotalsStore(spark, new_output_dir(spark, "totals-test"))
    first = spark.createDataFrame([(1, 10, 4.0, 1), (2, 10, 2.0, 1), (1, 11, 5.0, 1)], SCHEMA)
    batch = spark.createDataFrame([(3, 10, 3.0, 2), (3, 12, 1.0, 2), (3, 12, 1.0, 2)], SCHEMA)
    store.apply(first, batch_id="first")
    once = sorted(tuple(r) for r in store.apply(batch).collect())
    again = sorted(tuple(r) for r in store.apply(batch).collect())
    reopened = sorted(tuple(r) for r in TotalsStore(spark, store.root).apply(batch).collect())
    assert once == again == reopened == [
        (10, 9.0, 3, 3.0),
        (11, 5.0, 1, 5.0),
        (12, 2.0, 2, 1.0),
    ]


def test_totals_are_mergeable(spark, sf0001):
    valid = ops.valid_ratings(spark.read.parquet(f"{sf0001}/ratings.parquet"))
    left, right = valid.randomSplit([0.5, 0.5], seed=3)
    store = TotalsStore(spark, new_output_dir(spark, "totals-split"))
    store.apply(left, "left")
    merged = store.apply(right, "right")
    assert rows_of(merged) == rows_of(ops.movie_totals(valid))


def test_catalogue_latest_valid_line_wins(spark):
    # Made-up catalogue rows and delivered lines.
    movies = spark.createDataFrame(
        [(1, "Old One (1990)", None, None, None, [0] * 19), (2, "Two (1991)", None, None, "u", [1] + [0] * 18)],
        "movie_id long, title string, release_date date, video_release_date date, url string, genre_flags array<tinyint>",
    )
    flags = "|".join(["0"] * 18 + ["1"])
    lines = spark.createDataFrame(
        [
            ("a", 1, f"1|New One (1990)|01-Jan-1990||http://x|{flags}"),
            ("a", 2, f"1|Newer One (1990)|02-Feb-1990||http://y|{flags}\r"),
            ("a", 3, f"1|Bad flags|02-Feb-1990||http://y|{flags[:-1]}2"),
            ("a", 4, f"3|Three (2000)|bad-date|||{flags}"),
            ("a", 5, "4|Too short"),
        ],
        "source_file string, line_no long, line string",
    )
    merged, rejected = ops_upsert(movies, lines)
    got = {r.movie_id: r for r in merged.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].title == "Newer One (1990)" and str(got[1].release_date) == "1990-02-02"
    assert got[1].url == "http://y" and got[1].genre_flags[-1] == 1
    assert got[2].title == "Two (1991)"
    assert got[3].release_date is None and got[3].url is None
    assert sorted(r.line_no for r in rejected.collect()) == [3, 5]


def ops_upsert(movies, lines):
    from reelstats.operators.merge import upsert_catalogue

    return upsert_catalogue(movies, lines)


def test_versions_survive_an_unfinished_write(spark):
    from reelstats.sources.versioned import VersionedTable

    table = VersionedTable(spark, new_output_dir(spark, "versions"))
    assert table.latest_version() is None and table.read() is None
    for v in range(6):
        table.write(spark.createDataFrame([(v,)], "x long"), v)
    assert table.latest_version() == 5
    # Data of a version whose marker never landed (a job that died) is ignored.
    spark.createDataFrame([(99,)], "x long").write.parquet(table.version_path(6))
    assert table.latest_version() == 5
    assert [r.x for r in table.read().collect()] == [5]
    table.write(spark.createDataFrame([(6,)], "x long"), 6)
    assert table.latest_version() == 6 and [r.x for r in table.read().collect()] == [6]


def test_batch_counts_once_after_a_crash_before_commit(spark):
    store = TotalsStore(spark, new_output_dir(spark, "totals-crash"))
    first = spark.createDataFrame([(1, 10, 4.0, 1)], SCHEMA)
    batch = spark.createDataFrame([(2, 10, 2.0, 1)], SCHEMA)
    store.apply(first, batch_id="first")
    # A run that died after writing version 1's data but before committing it.
    spark.createDataFrame([(10, 999.0, 99, 1.0)], "movie_id long, rating_sum double, n_ratings long, avg_rating double").write.parquet(
        store.table.version_path(1)
    )
    assert not store.applied("second")
    totals = store.apply(batch, batch_id="second")
    assert [tuple(r) for r in totals.collect()] == [(10, 6.0, 2, 3.0)]
    assert [tuple(r) for r in store.apply(batch, batch_id="second").collect()] == [(10, 6.0, 2, 3.0)]
