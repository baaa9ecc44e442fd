"""Readers for the service's tables and delivered text lines, and text sinks."""
from reelstats.sources.rating_lines import (
    DIALECTS,
    ParsedLines,
    classify_rating_lines,
    parse_rating_lines,
    rating_line_fields,
)
from reelstats.sources.sinks import save_table, write_lines
from reelstats.sources.tables import (
    as_ratings,
    read_lines_table,
    read_ratings_files,
    read_table,
    read_text_lines,
    read_titles_files,
)

__all__ = [
    "DIALECTS",
    "as_ratings",
    "classify_rating_lines",
    "ParsedLines",
    "parse_rating_lines",
    "rating_line_fields",
    "read_lines_table",
    "read_ratings_files",
    "read_table",
    "read_text_lines",
    "read_titles_files",
    "save_table",
    "write_lines",
]
