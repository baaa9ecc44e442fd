"""Parsing delivered rating lines into typed ratings.

A rating line is meant to be ``user<TAB>movie<TAB>rating<TAB>unix_seconds``.
Deliveries are dirty, and the programs that consume them accept different lines,
so the rule is a named dialect:

``strict``      exactly four tab-separated fields, each a whole number; ids and
                rating within 32 bits, timestamp within 64 bits.
``tab``         at least three tab-separated fields; the first three whole numbers
                within 32 bits; the fourth is the timestamp when it is a whole
                number, else null; later fields are ignored.
``whitespace``  fields separated by runs of white space; at least three; ids whole
                numbers within 32 bits; the rating any finite decimal; timestamp
                as in ``tab``.
``java_tab``    tab-separated with empty trailing fields dropped; at least three
                fields, the movie and the rating whole numbers. Only movie and
                rating are required (loaders that read nothing else).
``movie_whitespace``  white-space separated; at least three fields, the movie a
                whole number and the rating a finite decimal; only those are required.

Every dialect first drops one trailing carriage return. Bad lines either fail the
job (``on_error='fail'``, the default) or are set aside with a reason
(``on_error='drop'``). The check sits in a filter, so it runs even when a query
reads only some of the columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.numbers import decimal_number, whole_number
from reelstats.functions.text import (
    computed_once,
    drop_trailing_cr,
    split_dropping_trailing_empty,
    split_keep_empty,
    split_whitespace,
)
from reelstats.schema import MOVIE, RATING, TS, USER
from reelstats.sources.sinks import save_table


@dataclass(frozen=True)
class Dialect:
    split: str  # "tab", "java_tab" or "whitespace"
    exact_fields: int | None
    min_fields: int
    user_bits: int | None  # None: the user field is not required
    movie_bits: int
    rating: str  # "whole" or "decimal"
    ts_required: bool


DIALECTS = {
    "strict": Dialect("tab", 4, 4, 32, 32, "whole32", True),
    "tab": Dialect("tab", None, 3, 32, 32, "whole32", False),
    "whitespace": Dialect("whitespace", None, 3, 32, 32, "decimal", False),
    "java_tab": Dialect("java_tab", None, 3, None, 64, "whole64", False),
    "movie_whitespace": Dialect("whitespace", None, 3, None, 64, "decimal", False),
}

REJECT_FIELDS = "fields"
REJECT_NUMBER = "number"


@dataclass(frozen=True)
class ParsedLines:
    """Typed ratings from accepted lines, and the rejected lines with their reason."""

    rows: DataFrame
    rejected: DataFrame

    def rejected_count(self) -> int:
        return self.rejected.count()


def rating_line_fields(line: Column, split: str) -> Column:
    """The fields of a rating line (one trailing carriage return dropped) under a split rule."""
    clean = drop_trailing_cr(line)
    if split == "tab":
        return split_keep_empty(clean, "\t")
    if split == "java_tab":
        return split_dropping_trailing_empty(clean, "\t")
    if split == "whitespace":
        return split_whitespace(clean)
    raise ValueError(f"unknown split rule {split!r}")


def classify_rating_lines(lines: DataFrame, dialect: str = "strict") -> DataFrame:
    """Every line with its place, its typed fields and ``reason`` (null when the line is accepted)."""
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}; choose one of {sorted(DIALECTS)}")
    d = DIALECTS[dialect]
    fields = F.col("_fields")
    n = F.size(fields)
    user = whole_number(F.get(fields, 0), d.user_bits or 64)
    movie = whole_number(F.get(fields, 1), d.movie_bits)
    if d.rating == "decimal":
        rating = decimal_number(F.get(fields, 2))
    else:
        rating = whole_number(F.get(fields, 2), 32 if d.rating == "whole32" else 64).cast("double")
    ts = whole_number(F.get(fields, 3), 64)

    required = [F.col(MOVIE).isNotNull(), F.col(RATING).isNotNull()]
    if d.user_bits is not None:
        required.append(F.col(USER).isNotNull())
    if d.ts_required:
        required.append(F.col(TS).isNotNull())
    numbers_ok = required[0]
    for cond in required[1:]:
        numbers_ok = numbers_ok & cond
    if d.exact_fields is not None:
        shape_ok = F.col("_n") == d.exact_fields
    else:
        shape_ok = F.col("_n") >= d.min_fields

    parsed = (
        lines.select(
            "source_file",
            "line_no",
            "line",
            computed_once(rating_line_fields(F.col("line"), d.split)).alias("_fields"),
        )
        .select(
            "source_file",
            "line_no",
            "line",
            n.alias("_n"),
            user.alias(USER),
            movie.alias(MOVIE),
            rating.alias(RATING),
            ts.alias(TS),
        )
        .withColumn(
            "reason",
            F.when(~shape_ok, F.lit(REJECT_FIELDS)).when(~numbers_ok, F.lit(REJECT_NUMBER)),
        )
        .drop("_n")
    )
    return parsed


def accepted_rows(classified: DataFrame, out_dir: str, *columns: str) -> DataFrame:
    """``columns`` of the accepted lines of a classified table; the rejected ones go to ``out_dir/rejected``.

    The raw lines are read and parsed once, into ``out_dir/parsed``, which keeps the text of
    rejected lines only.
    """
    text = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed = save_table(classified.withColumn("line", text), f"{out_dir}/parsed")
    rejected = parsed.where("reason is not null").select("source_file", "line_no", "line", "reason")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return parsed.where("reason is null").select(*columns)


def parse_rating_lines(
    lines: DataFrame, dialect: str = "strict", on_error: str = "fail"
) -> ParsedLines:
    """Typed ratings ``(user_id, movie_id, rating, ts)`` from ``(source_file, line_no, line)``.

    One row per accepted line, repeats kept: a file delivered twice gives its rows twice.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    parsed = classify_rating_lines(lines, dialect)
    if on_error == "fail":
        accepted = parsed.where(
            F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
                F.raise_error(
                    F.concat(
                        F.lit("rejected rating line "),
                        F.col("source_file"),
                        F.lit(":"),
                        F.col("line_no").cast("string"),
                        F.lit(" ("),
                        F.col("reason"),
                        F.lit(")"),
                    )
                )
            )
        )
    else:
        accepted = parsed.where(F.col("reason").isNull())
    rows = accepted.select(USER, MOVIE, RATING, TS)
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason"
    )
    return ParsedLines(rows=rows, rejected=rejected)
