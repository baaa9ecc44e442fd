"""Text sinks: part files of lines, no header, never into an existing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_lines(
    df: DataFrame, path: str, line: str | Column = "line", order_by: list | None = None
) -> None:
    """Write one text line per row to part files under ``path``.

    With ``order_by`` the rows are range-partitioned and sorted first, so reading
    the part files in name order gives the lines in that order; no single task
    has to hold all lines. Refuses to write when ``path`` already exists.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(out[line] if isinstance(line, str) else line).write.mode("errorifexists").text(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under a new ``path`` and return the written table.

    Later steps read the saved rows instead of recomputing them, and the lineage is
    cut: losing an executor afterwards costs a re-read, not a recomputation.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
