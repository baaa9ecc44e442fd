"""Column names and schemas of the ratings service tables."""

from __future__ import annotations

from pyspark.sql import types as T

USER = "user_id"
MOVIE = "movie_id"
RATING = "rating"
TS = "ts"
TITLE = "title"

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.LongType()),
        T.StructField(MOVIE, T.LongType()),
        T.StructField(RATING, T.DoubleType()),
        T.StructField(TS, T.LongType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField(MOVIE, T.LongType()),
        T.StructField(TITLE, T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("video_release_date", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("genre_flags", T.ArrayType(T.ByteType())),
    ]
)

RATING_COLUMNS = [USER, MOVIE, RATING, TS]
