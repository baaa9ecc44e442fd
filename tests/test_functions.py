"""Column functions against plain-Python statements of the same rules, on generated input."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstats.functions import (
    ascii_only,
    decimal_number,
    json_string,
    mean_text,
    rating_value_text,
    score_text,
    split_dropping_trailing_empty,
    whole_number,
)

WHOLE = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def whole_rule(text, bits):
    if text is None or not WHOLE.fullmatch(text):
        return None
    value = int(text)
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return value if lo <= value <= hi else None


def decimal_rule(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


field_text = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,22}", fullmatch=True),
    st.from_regex(r"[+-]?[0-9]{0,4}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,4})?", fullmatch=True),
    st.text(alphabet="0123456789+-.eE xN\t\r", max_size=8),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=300))
def test_number_grammar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t",
        whole_number(F.col("t"), 32).alias("w32"),
        whole_number(F.col("t"), 64).alias("w64"),
        decimal_number(F.col("t")).alias("d"),
    ).collect()
    for r in got:
        assert r.w32 == whole_rule(r.t, 32), r.t
        assert r.w64 == whole_rule(r.t, 64), r.t
        want = decimal_rule(r.t)
        assert (r.d is None and want is None) or r.d == want, r.t


def java_split(text, sep):
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet="ab\t", max_size=8), min_size=1, max_size=200))
def test_split_dropping_trailing_empty(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", split_dropping_trailing_empty(F.col("t"), "\t").alias("f")).collect():
        want = java_split(r.t, "\t")
        if len(want) >= 1:
            assert list(r.f) == want, repr(r.t)
        else:
            assert len(r.f) == 0 or r.f == [""], repr(r.t)


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=3, deadline=None)
@given(st.lists(finite, min_size=1, max_size=200))
def test_number_texts_read_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(
        "x",
        rating_value_text(F.col("x")).alias("v"),
        mean_text(F.col("x")).alias("m"),
        score_text(F.col("x")).alias("s"),
    ).collect()
    import numpy as np

    for r in rows:
        assert float(r.v) == r.x and "e" not in r.v.lower()
        assert ("." not in r.v) == float(r.x).is_integer()
        assert float(r.m) == r.x and "." in r.m and "e" not in r.m.lower()
        if abs(r.x) <= float(np.finfo(np.float32).max):
            assert np.float32(r.s) == np.float32(r.x) and "." in r.s
        digits = len(r.m.replace("-", "").replace(".", "").strip("0"))
        assert digits <= 17


def test_known_texts(spark):
    df = spark.createDataFrame([(2.0,), (3.5,), (-1.0,), (1.3157894736842106,)], "x double")
    rows = df.select(
        rating_value_text(F.col("x")).alias("v"), mean_text(F.col("x")).alias("m")
    ).collect()
    assert [r.v for r in rows] == ["2", "3.5", "-1", "1.3157894736842106"]
    assert [r.m for r in rows] == ["2.0", "3.5", "-1.0", "1.3157894736842106"]
    f = spark.createDataFrame([(4.873162269592285,), (5.0,)], "x double")
    assert [r.s for r in f.select(score_text(F.col("x")).alias("s")).collect()] == ["4.8731623", "5.0"]


def test_ascii_and_json(spark):
    # Made-up titles and keys with accents, quotes and a backslash.
    df = spark.createDataFrame([("Café Harbor",), ('say "hi"\\',), ("plain",)], "t string")
    rows = df.select(ascii_only(F.col("t")).alias("a"), json_string(F.col("t")).alias("j")).collect()
    assert [r.a for r in rows] == ["Caf Harbor", 'say "hi"\\', "plain"]
    import json

    assert [json.loads(r.j) for r in rows] == ["Café Harbor", 'say "hi"\\', "plain"]


def test_report_line_pads_by_characters_and_never_cuts(spark):
    from reelstats.functions import worst_movie_line

    # Made-up titles: one beyond the basic plane, one longer than the column.
    long_title = "L" * 95
    df = spark.createDataFrame(
        [(7, "Ünïcode 🎬 Film", 2.0), (12345678901, long_title, 1.5), (3, None, 3.25)],
        "movie_id long, title string, mean double",
    )
    lines = [r.l for r in df.select(worst_movie_line(F.col("movie_id"), F.col("title"), F.col("mean")).alias("l")).collect()]
    assert lines[0] == f"{7:>10}  {'Ünïcode 🎬 Film':<80} : 2.0"
    assert lines[1] == f"12345678901  {long_title} : 1.5"
    assert lines[2] == f"{3:>10}  {'null':<80} : 3.25"
