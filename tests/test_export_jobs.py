"""Text exports and end-to-end jobs from raw files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelstats.plans import analytics as A
from reelstats.plans import export as E
from reelstats.plans import jobs as J
from reelstats.session import new_output_dir
from reelstats.sources import write_lines
from tests.conftest import oracle_rows, rows_of

CASES = [
    (E.write_rating_pairs_tsv, E.WRITE_RATING_PAIRS_TSV_SQL),
    (E.write_json_pairs, E.WRITE_JSON_PAIRS_SQL),
    (E.padded_popularity_lines, E.PADDED_POPULARITY_LINES_SQL),
    (J.ratings_breakdown_job, J.RATINGS_BREAKDOWN_JOB_SQL),
    (J.ratings_breakdown_java_job, J.RATINGS_BREAKDOWN_JAVA_JOB_SQL),
    (J.ratings_popularity_job, J.RATINGS_POPULARITY_JOB_SQL),
    (J.worst_movies_rdd_job, J.WORST_MOVIES_RDD_JOB_SQL),
    (J.worst_movies_dataframe_job, J.WORST_MOVIES_DATAFRAME_JOB_SQL),
    (J.worst_movies_sql_job, J.WORST_MOVIES_SQL_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert rows_of(query(spark, data_dir)) == oracle_rows(data_dir, sql)


def _python_mean(x: float) -> str:
    text = repr(x)
    return text if "e" not in text else format(x, "f")


def test_worst_movies_report_lines(spark, sf001):
    report = E.worst_movies_report(spark, sf001).orderBy("rank").collect()
    worst = A.worst_movies(spark, sf001, 10, 100).orderBy("rank").collect()
    assert [r.rank for r in report] == list(range(1, 101))
    for got, want in zip(report, worst):
        title = want.title if want.title is not None else "null"
        expected = f"{want.movie_id:>10}  {title:<80} : {_python_mean(want.avg_rating)}"
        assert got.line == expected


def test_java_report_has_header_and_rows(spark, sf001):
    rows = J.worst_movies_java_rdd_job(spark, sf001).orderBy("rank").collect()
    assert len(rows) == 100 and rows[0].rank == 1
    assert all(r.line.startswith(f"{r.movie_id:>10}  ") for r in rows)


def test_ordered_lines_and_refusal(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") * 7919 % 3000).alias("position"), F.col("id").cast("string").alias("line")
    ).repartition(7)
    path = new_output_dir(spark, "ordered-test")
    write_lines(df, path, order_by=["position"])
    written = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            written += fh.read().splitlines()
    expected = [r.line for r in df.orderBy("position").collect()]
    assert written == expected
    with pytest.raises(PySparkException):
        write_lines(df, path)


def test_histogram_line_forms(spark):
    # Made-up ratings.
    ratings = spark.createDataFrame(
        [(1, 1, 3.0, 1), (1, 2, 3.5, 1), (2, 2, -1.0, 1), (3, 3, 3.0, 1)],
        "user_id long, movie_id long, rating double, ts long",
    )
    tsv = sorted(r.line for r in E.histogram_lines(ratings, "tsv").collect())
    assert tsv == sorted(["-1\t1", "3.5\t1", "3\t2"])
    js = sorted(r.line for r in E.histogram_lines(ratings, "json").collect())
    assert js == sorted(['"-1"\t1', '"3.5"\t1', '"3"\t2'])


def test_padded_counts_order_numerically(spark):
    # Made-up ratings: movie 17 rated 42 times, movie 18 three times.
    ratings = spark.createDataFrame(
        [(1, 17, 1.0, 1)] * 42 + [(1, 18, 1.0, 1)] * 3, "user_id long, movie_id long, rating double, ts long"
    )
    rows = E.padded_popularity(ratings).orderBy("position").collect()
    assert [r.line for r in rows] == ['"18"\t"00003"', '"17"\t"00042"']
    big = spark.createDataFrame([(123456,), (99999,), (42,)], "n long")
    assert sorted(r.p for r in big.select(E.padded_count(F.col("n")).alias("p")).collect()) == [
        "00042", "123456", "99999"
    ]


def test_text_files_get_exact_line_numbers(spark, tmp_path):
    from reelstats.sources import read_text_lines

    folder = tmp_path / "deliveries"
    folder.mkdir()
    # Made-up delivered rating files for the test, one with Windows line endings.
    (folder / "a.data").write_text("".join(f"{i}\t{i % 7}\t3\t100\n" for i in range(1, 5001)))
    (folder / "b.data").write_bytes(b"1\t2\t3\t4\r\n5\t6\t7\t8\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = read_text_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.line) for r in rows if r.source_file.endswith("a.data"))
    assert a == [(i, f"{i}\t{i % 7}\t3\t100") for i in range(1, 5001)]
    b = sorted((r.line_no, r.line) for r in rows if r.source_file.endswith("b.data"))
    assert b == [(1, "1\t2\t3\t4\r"), (2, "5\t6\t7\t8\r")]
    out = J.ratings_breakdown_java_files(spark, str(folder), new_output_dir(spark, "java-files"))
    assert {r.rating_key: r.n_lines for r in out.collect()} == {"3": 5001, "7": 1}
