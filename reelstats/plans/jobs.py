"""End-to-end jobs from the raw delivered files.

These are the batch programs of the ratings service: count lines per rating
level, count and order movies by popularity, and list the worst movies, each
reading raw rating lines (and catalogue lines for titles) and writing text
results. Every job sets rejected lines aside with their place
(``source_file``, ``line_no``) instead of failing on them, writes below a new
output folder and refuses to write into an existing one.

Each job has a library form taking DataFrames and an output folder, and a
``(spark, data_dir)`` form that reads the ``rating_lines`` and ``movie_lines``
tables and picks a fresh folder below the shared folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import operators as ops
from reelstats.functions.formats import (
    json_string,
    mean_text,
    padded_count,
    worst_movie_line,
)
from reelstats.functions.text import computed_once
from reelstats.plans.analytics import MOVIE_RATING_VIEW, register_ratings_view, worst_movies_of
from reelstats.schema import MOVIE, RATING, TITLE, TS, USER
from reelstats.session import new_output_dir
from reelstats.sources.movie_lines import read_titles
from reelstats.sources.rating_lines import accepted_rows, classify_rating_lines, rating_line_fields
from reelstats.sources.sinks import save_table, write_lines
from reelstats.sources.tables import read_lines_table, read_text_lines

log = logging.getLogger(__name__)


def _log_rejected(spark: SparkSession, out_dir: str) -> None:
    """Log how many lines were set aside; the count comes from the Parquet footers."""
    log.info("%d rejected lines set aside in %s/rejected", spark.read.parquet(f"{out_dir}/rejected").count(), out_dir)


def _raw_field_counts(
    lines: DataFrame, split: str, field: int, accept, key: str, out_dir: str
) -> DataFrame:
    """Count accepted lines per raw field text; rejected lines go to ``out_dir/rejected``."""
    fields = F.col("_fields")
    tagged = lines.select(
        "source_file",
        "line_no",
        "line",
        computed_once(rating_line_fields(F.col("line"), split)).alias("_fields"),
    ).select(
        "source_file", "line_no", "line", F.get(fields, field).alias(key), F.size(fields).alias("_n")
    ).withColumn("_accepted", F.coalesce(accept(F.col("_n")), F.lit(False)))
    text = F.when(~F.col("_accepted"), F.col("line"))  # the raw lines are read and split once
    tagged = save_table(tagged.withColumn("line", text), f"{out_dir}/parsed")
    tagged.where(~F.col("_accepted")).select("source_file", "line_no", "line").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/rejected")
    _log_rejected(lines.sparkSession, out_dir)
    counts = tagged.where("_accepted").groupBy(key).agg(F.count(F.lit(1)).alias("n_lines"))
    return save_table(counts, f"{out_dir}/counts")


def ratings_breakdown(lines: DataFrame, out_dir: str) -> DataFrame:
    """Lines per rating text of four-field tab lines; writes ``JSON key<TAB>count`` lines.

    The key is the third field exactly as written: ``3`` and ``3.0`` are different
    keys, and a header line counts under ``rating``.
    """
    counts = _raw_field_counts(lines, "tab", 2, lambda n: n == 4, "rating_key", out_dir)
    line = F.concat(json_string(F.col("rating_key")), F.lit("\t"), F.col("n_lines").cast("string"))
    write_lines(counts.withColumn("line", line), f"{out_dir}/lines")
    return counts


RATINGS_BREAKDOWN_JOB_SQL = """
WITH clean AS (SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                      ELSE line END AS l FROM rating_lines),
split AS (SELECT string_split(l, chr(9)) AS f FROM clean)
SELECT f[3] AS rating_key, count(*) AS n_lines FROM split WHERE len(f) = 4 GROUP BY f[3]
"""


def ratings_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating lines per rating text and write the counts as JSON pairs."""
    lines = read_lines_table(spark, data_dir, "rating_lines")
    return ratings_breakdown(lines, new_output_dir(spark, "ratings_breakdown"))


def ratings_breakdown_java(lines: DataFrame, out_dir: str) -> DataFrame:
    """Lines per third field under Java's split (trailing empty fields dropped, three or more kept).

    Writes ``key<TAB>count`` part files without header.
    """
    counts = _raw_field_counts(lines, "java_tab", 2, lambda n: n >= 3, "rating_key", out_dir)
    line = F.concat(F.col("rating_key"), F.lit("\t"), F.col("n_lines").cast("string"))
    write_lines(counts.withColumn("line", line), f"{out_dir}/lines")
    return counts


def ratings_breakdown_java_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The same job over a folder of delivered text files, writing below ``output_dir``."""
    return ratings_breakdown_java(read_text_lines(spark, input_dir), output_dir)


RATINGS_BREAKDOWN_JAVA_JOB_SQL = """
WITH clean AS (SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                      ELSE line END AS l FROM rating_lines),
split AS (SELECT string_split(regexp_replace(l, '\\t+$', ''), chr(9)) AS f FROM clean)
SELECT f[3] AS rating_key, count(*) AS n_lines FROM split WHERE len(f) >= 3 GROUP BY f[3]
"""


def ratings_breakdown_java_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating lines per third field as split by Java, writing key, tab, count part files."""
    lines = read_lines_table(spark, data_dir, "rating_lines")
    return ratings_breakdown_java(lines, new_output_dir(spark, "ratings_breakdown_java"))


def ratings_popularity(lines: DataFrame, out_dir: str) -> DataFrame:
    """Lines per raw movie text, ordered by count then key; writes JSON key and padded count lines."""
    counts = _raw_field_counts(lines, "tab", 1, lambda n: n == 4, "movie_key", out_dir)
    ranked = ops.with_position(counts, [F.col("n_lines"), F.col("movie_key")])
    result = ranked.select(
        "movie_key",
        "n_lines",
        padded_count(F.col("n_lines")).alias("padded_count"),
        F.col("position").cast("int").alias("position"),
    )
    line = F.concat(json_string(F.col("movie_key")), F.lit("\t"), json_string(F.col("padded_count")))
    write_lines(result.withColumn("line", line), f"{out_dir}/lines", order_by=["position"])
    return result


RATINGS_POPULARITY_JOB_SQL = """
WITH clean AS (SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                      ELSE line END AS l FROM rating_lines),
split AS (SELECT string_split(l, chr(9)) AS f FROM clean),
counts AS (SELECT f[2] AS movie_key, count(*) AS n_lines FROM split WHERE len(f) = 4 GROUP BY f[2])
SELECT movie_key, n_lines, printf('%05d', n_lines) AS padded_count,
       CAST(row_number() OVER (ORDER BY n_lines, movie_key) AS INTEGER) AS position
FROM counts
"""


def ratings_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating lines per movie and write every movie with its padded count, least rated first."""
    lines = read_lines_table(spark, data_dir, "rating_lines")
    return ratings_popularity(lines, new_output_dir(spark, "ratings_popularity"))


def _parse_and_quarantine(lines: DataFrame, dialect: str, out_dir: str) -> DataFrame:
    rows = accepted_rows(classify_rating_lines(lines, dialect), out_dir, USER, MOVIE, RATING, TS)
    _log_rejected(lines.sparkSession, out_dir)
    return rows


def worst_movies_from_lines(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out_dir: str,
    dialect: str = "movie_whitespace",
    k: int = 10,
    more_than: int = 10,
) -> DataFrame:
    """``(rank, movie_id, title, n_ratings, avg_rating)``: lowest means among movies with more than ``more_than`` lines.

    Titles come from the catalogue lines (latest line per id) and are looked up
    for the k result rows only.
    """
    ratings = _parse_and_quarantine(rating_lines, dialect, out_dir)
    titles = read_titles(movie_lines)
    return save_table(worst_movies_of(ratings, titles, more_than, k), f"{out_dir}/worst")


WORST_MOVIES_FROM_LINES_SQL = """
WITH clean AS (SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                      ELSE line END AS l FROM rating_lines),
split AS (SELECT regexp_extract_all(l, '[^\\t\\n\\x0b\\f\\r ]+') AS f FROM clean),
typed AS (SELECT CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
          CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN TRY_CAST(f[3] AS DOUBLE) END AS rating
          FROM split WHERE len(f) >= 3),
stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM typed
          WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
          GROUP BY movie_id HAVING count(*) > 10),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY avg_rating, movie_id) AS INTEGER) AS rank, *
           FROM stats QUALIFY rank <= 10),
mclean AS (SELECT source_file, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                      ELSE line END AS l FROM movie_lines),
msplit AS (SELECT source_file, line_no, string_split(l, '|') AS f FROM mclean),
titles AS (SELECT TRY_CAST(f[1] AS BIGINT) AS movie_id, arg_max(f[2], (source_file, line_no)) AS title
           FROM msplit WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+')
           GROUP BY 1)
"""

WORST_MOVIES_RDD_JOB_SQL = (
    WORST_MOVIES_FROM_LINES_SQL
    + "SELECT rank, ranked.movie_id, titles.title, avg_rating FROM ranked LEFT JOIN titles USING (movie_id)"
)

WORST_MOVIES_DATAFRAME_JOB_SQL = (
    WORST_MOVIES_FROM_LINES_SQL
    + "SELECT rank, ranked.movie_id, titles.title, n_ratings, avg_rating "
    "FROM ranked LEFT JOIN titles USING (movie_id)"
)


def worst_movies_rdd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten lowest-mean movies with more than ten ratings from raw files; prints title and mean lines."""
    out = new_output_dir(spark, "worst_movies_rdd")
    worst = worst_movies_from_lines(
        read_lines_table(spark, data_dir, "rating_lines"),
        read_lines_table(spark, data_dir, "movie_lines"),
        out,
    )
    line = F.concat_ws(" ", F.coalesce(F.col(TITLE), F.lit("null")), mean_text(F.col("avg_rating")))
    write_lines(worst.withColumn("line", line), f"{out}/report", order_by=["rank"])
    return worst.select("rank", MOVIE, TITLE, "avg_rating")


def worst_movies_dataframe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten lowest-mean movies with more than ten ratings, with title, count and mean, from raw files."""
    out = new_output_dir(spark, "worst_movies_dataframe")
    return worst_movies_from_lines(
        read_lines_table(spark, data_dir, "rating_lines"),
        read_lines_table(spark, data_dir, "movie_lines"),
        out,
    )


REPORT_HEADER = ("movie_id", "title", "avg_rating")
REPORT_RULE_WIDTH = 10 + 2 + 80 + 3 + 18


def worst_movies_java_report(
    rating_lines: DataFrame, movie_lines: DataFrame, out_dir: str, k: int = 100
) -> DataFrame:
    """Hundred lowest-mean movies (Java tab split) as fixed-width lines after a header and a rule."""
    worst = worst_movies_from_lines(rating_lines, movie_lines, out_dir, dialect="java_tab", k=k)
    rows = worst.withColumn("line", worst_movie_line(F.col(MOVIE), F.col(TITLE), F.col("avg_rating")))
    spark = worst.sparkSession
    header = spark.createDataFrame(
        [(-1, "%10s  %-80s : %s" % REPORT_HEADER), (0, "-" * REPORT_RULE_WIDTH)],
        "rank int, line string",
    )
    write_lines(
        header.unionByName(rows.select("rank", "line")), f"{out_dir}/report", order_by=["rank"]
    )
    return rows.select("rank", MOVIE, TITLE, "avg_rating", "line")


def worst_movies_java_rdd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hundred lowest-mean movies with more than ten ratings as fixed-width lines."""
    return worst_movies_java_report(
        read_lines_table(spark, data_dir, "rating_lines"),
        read_lines_table(spark, data_dir, "movie_lines"),
        new_output_dir(spark, "worst_movies_java_rdd"),
    )


SQL_JOB_QUERIES = {
    "frequently_rated": (
        f"SELECT movie_id, COUNT(movie_id) AS rating_count FROM {MOVIE_RATING_VIEW} "
        "GROUP BY movie_id HAVING COUNT(movie_id) > 10 ORDER BY rating_count, movie_id"
    ),
    "mean_ratings": (
        f"SELECT movie_id, AVG(rating) AS avg_rating FROM {MOVIE_RATING_VIEW} GROUP BY movie_id"
    ),
    "rating_counts": (
        f"SELECT movie_id, COUNT(*) AS n_ratings FROM {MOVIE_RATING_VIEW} "
        "GROUP BY movie_id ORDER BY n_ratings DESC, movie_id"
    ),
    "counts_with_means": (
        f"SELECT c.movie_id, c.n_ratings, m.avg_rating FROM "
        f"(SELECT movie_id, COUNT(*) AS n_ratings FROM {MOVIE_RATING_VIEW} GROUP BY movie_id) c "
        f"JOIN (SELECT movie_id, AVG(rating) AS avg_rating FROM {MOVIE_RATING_VIEW} GROUP BY movie_id) m "
        "ON c.movie_id = m.movie_id"
    ),
    "worst": (
        "SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_rating, movie_id) AS INT) AS rank, "
        "movie_id, n_ratings, avg_rating FROM ("
        f"SELECT movie_id, COUNT(*) AS n_ratings, AVG(rating) AS avg_rating FROM {MOVIE_RATING_VIEW} "
        "GROUP BY movie_id HAVING COUNT(*) > 10 ORDER BY avg_rating, movie_id LIMIT 10)"
    ),
}


def worst_movies_sql(rating_lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse ratings (Java tab split), expose them as the ``movie_rating`` view and answer in SQL.

    The parsed ratings are kept in memory for the five statements; each
    statement's result is written below ``out_dir``. Returns the ten lowest-mean
    movies with more than ten ratings.
    """
    ratings = _parse_and_quarantine(rating_lines, "java_tab", out_dir).persist()
    try:
        register_ratings_view(ratings)
        spark = ratings.sparkSession
        for name, statement in SQL_JOB_QUERIES.items():
            if name != "worst":
                spark.sql(statement).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        return save_table(spark.sql(SQL_JOB_QUERIES["worst"]), f"{out_dir}/worst")
    finally:
        ratings.unpersist()


WORST_MOVIES_SQL_JOB_SQL = """
WITH clean AS (SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                      ELSE line END AS l FROM rating_lines),
split AS (SELECT string_split(regexp_replace(l, '\\t+$', ''), chr(9)) AS f FROM clean),
typed AS (SELECT CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
          CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN CAST(TRY_CAST(f[3] AS BIGINT) AS DOUBLE) END AS rating
          FROM split WHERE len(f) >= 3),
stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM typed
          WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id HAVING count(*) > 10)
SELECT CAST(row_number() OVER (ORDER BY avg_rating, movie_id) AS INTEGER) AS rank,
       movie_id, n_ratings, avg_rating FROM stats QUALIFY rank <= 10
"""


def worst_movies_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating lines exposed to SQL; the ten lowest-mean movies above ten ratings."""
    return worst_movies_sql(
        read_lines_table(spark, data_dir, "rating_lines"), new_output_dir(spark, "worst_movies_sql")
    )
