"""Strict number parsing for raw text fields.

Spark's casts are lenient (they trim blanks and accept ``12.0`` for a double), so
each field is first matched against the exact grammar and only then cast.
``\\A`` and ``\\z`` anchor at the very ends of the text: ``$`` would also match
before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else (captured whole).
WHOLE_NUMBER = r"\A([+-]?[0-9]+)\z"
# Sign, digits, optional fraction and exponent (captured whole).
DECIMAL_NUMBER = r"\A([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def whole_number(text: Column, bits: int = 64) -> Column:
    """The bigint value of ``text`` when it is a whole number within ``bits`` signed bits, else null.

    Text that does not match the grammar extracts as the empty string, which
    casts to null; a value outside the range also casts to null.
    """
    matched = F.regexp_extract(text, WHOLE_NUMBER, 1)
    if bits == 32:
        return matched.try_cast("int").cast("bigint")
    if bits == 64:
        return matched.try_cast("bigint")
    raise ValueError("bits must be 32 or 64")


def decimal_number(text: Column) -> Column:
    """The double value of ``text`` when it is a finite decimal number, else null (NaN and infinity too)."""
    value = F.regexp_extract(text, DECIMAL_NUMBER, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)
