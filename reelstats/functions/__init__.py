"""Column expressions shared by the readers, operators and report writers."""

from reelstats.functions.formats import (
    json_string,
    mean_text,
    padded_count,
    rating_value_text,
    score_text,
    worst_movie_line,
)
from reelstats.functions.numbers import decimal_number, whole_number
from reelstats.functions.text import (
    ascii_only,
    computed_once,
    drop_trailing_cr,
    split_dropping_trailing_empty,
    split_keep_empty,
    split_whitespace,
)

__all__ = [
    "ascii_only",
    "computed_once",
    "decimal_number",
    "drop_trailing_cr",
    "json_string",
    "mean_text",
    "padded_count",
    "rating_value_text",
    "score_text",
    "split_dropping_trailing_empty",
    "split_keep_empty",
    "split_whitespace",
    "whole_number",
    "worst_movie_line",
]
