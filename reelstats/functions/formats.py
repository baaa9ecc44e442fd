"""Text forms of results: JSON pairs, padded counts and report lines.

Numbers are printed as the shortest decimal that reads back as the same value.
The JVM's own double-to-text conversion does not always give the shortest digits
(and switches to exponent notation), so those conversions run as vectorised
pandas functions. They are applied only to small, already reduced results:
histogram levels and the rows of a top-k report.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from reelstats.session import ship_library


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal, quotes and escapes included."""
    encoded = F.to_json(F.array(text))
    return encoded.substr(F.lit(2), F.length(encoded) - 2)


def padded_count(n: Column) -> Column:
    """Decimal digits of ``n`` left-padded with zeros to five places; longer numbers stay whole."""
    return F.format_string("%05d", n)


def _value_text(x: float) -> str:
    if x != x:
        return "NaN"
    if np.isfinite(x) and float(x).is_integer():
        return str(int(x))
    return np.format_float_positional(x, unique=True, trim="-")


def _mean_text(x: float) -> str:
    if x != x:
        return "NaN"
    return np.format_float_positional(x, unique=True, trim="0")


def _float_text(x: float) -> str:
    if x != x:
        return "NaN"
    return np.format_float_positional(np.float32(x), unique=True, trim="0")


@F.pandas_udf(T.StringType())
def _rating_value_text_udf(values: pd.Series) -> pd.Series:
    return values.map(_value_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def _mean_text_udf(values: pd.Series) -> pd.Series:
    return values.map(_mean_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def _score_text_udf(values: pd.Series) -> pd.Series:
    return values.map(_float_text, na_action="ignore")


def _ship() -> None:
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_library(active)


def rating_value_text(rating: Column) -> Column:
    """A rating level as text: no decimal point when whole (``3``, ``-1``), else shortest (``3.5``)."""
    _ship()
    return _rating_value_text_udf(rating.cast("double"))


def mean_text(mean: Column) -> Column:
    """A double as the shortest round-trip decimal with at least one digit after the point (``2.0``)."""
    _ship()
    return _mean_text_udf(mean.cast("double"))


def score_text(score: Column) -> Column:
    """A 32-bit float as the shortest decimal that reads back as the same float (``4.8731623``, ``5.0``)."""
    _ship()
    return _score_text_udf(score.cast("float"))


def _pad(text: Column, width: int, left: bool) -> Column:
    """Pad to ``width`` characters (code points) with spaces; longer text stays whole."""
    size = F.greatest(F.lit(width), F.length(text))
    return F.lpad(text, size, " ") if left else F.rpad(text, size, " ")


def worst_movie_line(movie_id: Column, title: Column, mean: Column) -> Column:
    """Fixed-width report line: id right-aligned in 10, two spaces, title padded to 80 (never cut), `` : `` and the mean."""
    return F.concat(
        _pad(movie_id.cast("string"), 10, left=True),
        F.lit("  "),
        _pad(F.coalesce(title, F.lit("null")), 80, left=False),
        F.lit(" : "),
        mean_text(mean),
    )
