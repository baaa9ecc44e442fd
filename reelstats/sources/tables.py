"""Table readers.

The service keeps one Parquet table per name in a data folder. Raw deliveries are
text files; ``read_text_lines`` turns a folder of them into the same
``(source_file, line_no, line)`` table the line parsers take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Where the Parquet table ``name`` of a data folder lies."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def file_listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(path, length, modificationTime)`` of every data file below ``paths``; no file is opened."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return listed.select("path", "length", "modificationTime")


def as_ratings(
    df: DataFrame, user: str, movie: str, rating: str, ts: str | None = None
) -> DataFrame:
    """Records with any column names turned into the typed ratings table.

    ``(user_id long, movie_id long, rating double, ts long)``; ``ts`` is null when
    the records carry no timestamp. Values that do not convert become null, which
    the validity rule then sets aside.
    """
    return df.select(
        F.col(user).try_cast("long").alias("user_id"),
        F.col(movie).try_cast("long").alias("movie_id"),
        F.col(rating).try_cast("double").alias("rating"),
        (F.col(ts).try_cast("long") if ts else F.lit(None).cast("long")).alias("ts"),
    )


def read_lines_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Delivered lines: ``source_file``, ``line_no`` (1-based) and ``line``.

    They come from the table ``name`` or, where the data folder has none, from the text files in
    its subfolder ``name``.
    """
    try:
        table = read_table(spark, data_dir, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_text_lines(spark, f"{data_dir.rstrip('/')}/{name}")
    return table.select("source_file", "line_no", "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``(source_file, line_no, line)``.

    Only ``\n`` ends a line, so a carriage return before it stays in the line.
    Large files are split across tasks. Line numbers are exact without putting a
    file in one task: rows of one file split are consecutive in its task, so each
    row's place in its split plus the number of lines in the file's earlier
    splits gives its line number. The offset table has one row per split, keyed
    by a 64-bit hash of the file path.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.xxhash64(F.col("_metadata.file_path")).alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    # One row of four longs per split: the broadcast grows with the number of
    # splits, not with the data or the length of file paths.
    splits = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return raw.join(F.broadcast(offsets), ["_file", "_block"]).select(
        "source_file",
        (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).alias("line_no"),
        "line",
    )


def read_ratings_files(spark: SparkSession, path: str, dialect: str = "strict", on_error: str = "fail"):
    """Typed ratings from delivered rating files under ``path`` (see ``sources.rating_lines``).

    Returns the ``ParsedLines`` of the files: accepted rows and rejected lines.
    """
    from reelstats.sources.rating_lines import parse_rating_lines

    return parse_rating_lines(read_text_lines(spark, path), dialect, on_error)


def read_titles_files(spark: SparkSession, path: str, ascii: bool = False) -> DataFrame:
    """``(movie_id, title)`` from delivered catalogue files under ``path``; the latest line per id wins."""
    from reelstats.sources.movie_lines import read_titles

    return read_titles(read_text_lines(spark, path), ascii=ascii)
