"""Turning delivered text lines into typed tables, with bad lines set aside.

The ``*_SQL`` constants state the same parsing rules in plain SQL over the tables
as views named after them; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import operators as ops
from reelstats.schema import MOVIE, RATING, TS, USER
from reelstats.session import new_output_dir
from reelstats.sources.movie_lines import read_titles
from reelstats.sources.rating_lines import ParsedLines, accepted_rows, classify_rating_lines, parse_rating_lines
from reelstats.sources.tables import read_lines_table, read_table

log = logging.getLogger(__name__)

# Shared SQL fragments: one trailing carriage return dropped, then the field grammar.
_CLEAN = (
    "clean AS (SELECT source_file, line_no, line, "
    "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l "
    "FROM {table})"
)
_WHOLE = "regexp_full_match({f}, '[+-]?[0-9]+')"
_INT32 = f"(CASE WHEN {_WHOLE} THEN TRY_CAST({{f}} AS BIGINT) END)"
_IN32 = "BETWEEN -2147483648 AND 2147483647"


def _w32(f: str) -> str:
    v = _INT32.format(f=f)
    return f"(CASE WHEN {v} {_IN32} THEN {v} END)"


def _w64(f: str) -> str:
    return _INT32.format(f=f)


def _strict_sql(select: str) -> str:
    return f"""
WITH {_CLEAN.format(table='rating_lines')},
split AS (SELECT *, string_split(l, chr(9)) AS f FROM clean),
typed AS (SELECT *, len(f) AS n,
  {_w32('f[1]')} AS user_id, {_w32('f[2]')} AS movie_id,
  CAST({_w32('f[3]')} AS DOUBLE) AS rating, {_w64('f[4]')} AS ts FROM split)
{select}
"""


READ_RATINGS_STRICT_SQL = _strict_sql(
    "SELECT user_id, movie_id, rating, ts FROM typed WHERE n = 4 AND user_id IS NOT NULL "
    "AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL"
)

RATING_LINE_QUARANTINE_SQL = _strict_sql(
    "SELECT source_file, line_no, line, CASE WHEN n <> 4 THEN 'fields' ELSE 'number' END AS reason "
    "FROM typed WHERE n <> 4 OR user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL"
)

READ_RATINGS_TAB_SQL = f"""
WITH {_CLEAN.format(table='rating_lines')},
split AS (SELECT *, string_split(l, chr(9)) AS f FROM clean),
typed AS (SELECT len(f) AS n,
  {_w32('f[1]')} AS user_id, {_w32('f[2]')} AS movie_id,
  CAST({_w32('f[3]')} AS DOUBLE) AS rating,
  CASE WHEN len(f) >= 4 THEN {_w64('f[4]')} END AS ts FROM split)
SELECT user_id, movie_id, rating, ts FROM typed
WHERE n >= 3 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
"""

_DECIMAL = "regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"

READ_RATINGS_WHITESPACE_SQL = f"""
WITH {_CLEAN.format(table='rating_lines')},
split AS (SELECT *, regexp_extract_all(l, '[^\\t\\n\\x0b\\f\\r ]+') AS f FROM clean),
typed AS (SELECT len(f) AS n,
  {_w32('f[1]')} AS user_id, {_w32('f[2]')} AS movie_id,
  CASE WHEN {_DECIMAL.format(f='f[3]')} THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
  CASE WHEN len(f) >= 4 THEN {_w64('f[4]')} END AS ts FROM split)
SELECT user_id, movie_id, rating, ts FROM typed
WHERE n >= 3 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND isfinite(rating)
"""

_TITLES = f"""
WITH {_CLEAN.format(table='movie_lines')},
split AS (SELECT source_file, line_no, string_split(l, '|') AS f FROM clean),
used AS (SELECT source_file, line_no, {_w64('f[1]')} AS movie_id, f[2] AS title
         FROM split WHERE len(f) >= 2)
"""

READ_MOVIES_SQL = (
    _TITLES
    + "SELECT movie_id, arg_max(title, (source_file, line_no)) AS title FROM used "
    "WHERE movie_id IS NOT NULL GROUP BY movie_id"
)

READ_MOVIES_ASCII_SQL = (
    _TITLES
    + "SELECT movie_id, regexp_replace(arg_max(title, (source_file, line_no)), '[^\\x00-\\x7F]', '', 'g') "
    "AS title FROM used WHERE movie_id IS NOT NULL GROUP BY movie_id"
)


def parsed_rating_lines(
    spark: SparkSession, data_dir: str, dialect: str, on_error: str = "drop"
) -> ParsedLines:
    """The ``rating_lines`` table parsed under a dialect."""
    return parse_rating_lines(read_lines_table(spark, data_dir, "rating_lines"), dialect, on_error)


def read_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from lines of exactly four tab-separated whole numbers.

    Lines are parsed once; the rejected ones go to a quarantine folder and their number is logged.
    """
    out = new_output_dir(spark, "strict_ratings")
    classified = classify_rating_lines(read_lines_table(spark, data_dir, "rating_lines"), "strict")
    rows = accepted_rows(classified, out, USER, MOVIE, RATING, TS)
    rejected = spark.read.parquet(f"{out}/rejected").count()
    log.info("strict rating lines: %d rejected, quarantined in %s/rejected", rejected, out)
    return rows


def read_ratings_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from lines with at least three tab-separated fields; missing timestamp null."""
    return parsed_rating_lines(spark, data_dir, "tab").rows


def read_ratings_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from white-space separated lines; fractional ratings allowed."""
    return parsed_rating_lines(spark, data_dir, "whitespace").rows


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw rating line the strict rule rejects, with its place and reason."""
    return parsed_rating_lines(spark, data_dir, "strict").rejected


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(movie_id, title)`` per id from the catalogue lines; the latest line wins."""
    return read_titles(read_lines_table(spark, data_dir, "movie_lines"))


def read_movies_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_movies`` with every non-ASCII character deleted from titles."""
    return read_titles(read_lines_table(spark, data_dir, "movie_lines"), ascii=True)


VALIDATE_RATINGS_SQL = (
    "SELECT user_id, movie_id, rating, ts FROM ratings WHERE user_id IS NOT NULL "
    "AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"
)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings; rows with missing ids or ratings go to a quarantine table, counts logged."""
    ratings = read_table(spark, data_dir, "ratings")
    result = ops.validate_ratings(ratings, on_error="drop")
    out = new_output_dir(spark, "ratings_quarantine")
    result.invalid.write.mode("errorifexists").parquet(out)
    # Both counts come from Parquet footers: no second pass over the rows.
    invalid = spark.read.parquet(out).count()
    total = ratings.count()
    log.info("ratings validation: %d valid, %d invalid, quarantine in %s", total - invalid, invalid, out)
    return result.valid


LATE_DAYS = 30
DELIVERY_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"

RATING_DELIVERY_REPORT_SQL = _strict_sql(
    """,
per_line AS (SELECT source_file, line_no, count(*) AS copies,
             bool_and(n = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL
                      AND rating IS NOT NULL AND ts IS NOT NULL) AS accepted,
             min(ts) AS ts
             FROM typed GROUP BY source_file, line_no),
dated AS (SELECT *, TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
                    AS delivery_date FROM per_line)
SELECT source_file, delivery_date, sum(copies) AS n_rows, sum(copies - 1) AS n_repeated_rows,
       sum(CASE WHEN accepted THEN 0 ELSE copies END) AS n_rejected,
       sum(CASE WHEN accepted AND ts < (datediff('day', DATE '1970-01-01', delivery_date) - 30) * 86400
                THEN copies ELSE 0 END) AS n_late,
       min(CASE WHEN accepted THEN ts END) AS oldest_ts
FROM dated GROUP BY source_file, delivery_date
"""
)


def delivery_report(lines: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per delivered rating file: rows, repeated rows, rejected rows and late ratings.

    ``delivery_date`` is the ``yyyy-mm-dd`` folder in the file's path. A rating is
    late when its timestamp lies more than ``late_days`` before that date (UTC).
    Rows sharing ``(source_file, line_no)`` are copies of one line: the second and
    later copies count as repeated rows, and every copy counts in ``n_rows``,
    ``n_rejected`` and ``n_late``. Lines are judged by the strict rule.
    """
    classified = classify_rating_lines(lines, "strict")
    per_line = classified.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_and(F.col("reason").isNull()).alias("accepted"),
        F.min("ts").alias("ts"),
    )
    delivery = F.try_to_date(F.regexp_extract("source_file", DELIVERY_DATE, 1), "yyyy-MM-dd")
    cutoff = (F.unix_date(F.col("delivery_date")) - F.lit(late_days)) * F.lit(86400)
    dated = per_line.withColumn("delivery_date", delivery)
    return dated.groupBy("source_file", "delivery_date").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeated_rows"),
        F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("copies"))).alias("n_rejected"),
        F.sum(
            F.when(F.col("accepted") & (F.col("ts") < cutoff), F.col("copies")).otherwise(0)
        ).alias("n_late"),
        F.min(F.when(F.col("accepted"), F.col("ts"))).alias("oldest_ts"),
    )


def rating_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor delivered rating files: per file, rows, redelivered copies, rejected lines, late ratings."""
    return delivery_report(read_lines_table(spark, data_dir, "rating_lines"))
