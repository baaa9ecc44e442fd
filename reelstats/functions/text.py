"""Line cleaning and field splitting for delivered text files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line (Windows line endings)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_keep_empty(line: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty fields, trailing ones included."""
    return F.split(line, _literal(separator), -1)


def split_dropping_trailing_empty(line: Column, separator: str) -> Column:
    """Split on a literal separator and drop empty fields at the end, as ``String.split`` in Java does."""
    sep = _literal(separator)
    trimmed = F.regexp_replace(line, f"(?:{sep})+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, sep, -1))


def split_whitespace(line: Column) -> Column:
    """Fields separated by runs of white space; leading and trailing white space is ignored."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def ascii_only(text: Column) -> Column:
    """Delete every character above U+007F; nothing is put in its place."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def _literal(separator: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in separator)


def computed_once(expr: Column) -> Column:
    """``expr`` as a generator output (one row out per row in).

    Catalyst pushes filters below projections by substituting the projected
    expressions, so an expensive split used by several parsed columns would be
    re-evaluated inside the filter once per use. Filters on a generator's output
    stay above it, so the expression is evaluated once per row.
    """
    return F.explode(F.array(expr))
