"""Merging new ratings and new catalogue lines into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats import operators as ops
from reelstats.operators.merge import TotalsStore, upsert_catalogue
from reelstats.session import new_output_dir
from reelstats.sources.sinks import save_table
from reelstats.sources.tables import read_lines_table, read_table

MOVIE_TOTALS_UPSERT_SQL = """
WITH both_tables AS (SELECT user_id, movie_id, rating FROM ratings
                     UNION ALL SELECT user_id, movie_id, rating FROM extra_ratings),
valid AS (SELECT * FROM both_tables WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
          AND rating IS NOT NULL AND NOT isnan(rating))
SELECT movie_id, sum(rating) AS rating_sum, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
FROM valid GROUP BY movie_id
"""


def movie_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stored totals from ``ratings``, then merge the ``extra_ratings`` batch into them.

    The store records the applied batch, so merging the same batch again adds nothing.
    """
    store = TotalsStore(spark, new_output_dir(spark, "movie_totals"))
    store.apply(ops.valid_ratings(read_table(spark, data_dir, "ratings")), batch_id="initial ratings")
    return store.apply(ops.valid_ratings(read_table(spark, data_dir, "extra_ratings")))


MOVIE_CATALOG_UPSERT_SQL = """
WITH clean AS (SELECT source_file, line_no,
               CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
               FROM movie_lines),
split AS (SELECT source_file, line_no, string_split(l, '|') AS f FROM clean),
valid AS (SELECT source_file, line_no, f FROM split
          WHERE len(f) = 24 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
            AND list_bool_and(list_transform(f[6:24], lambda x: x IN ('0', '1')))),
latest AS (SELECT CAST(f[1] AS BIGINT) AS movie_id, arg_max(f, (source_file, line_no)) AS f
           FROM valid GROUP BY 1),
updates AS (SELECT movie_id, f[2] AS title,
            CAST(try_strptime(f[3], '%d-%b-%Y') AS DATE) AS release_date,
            CAST(try_strptime(f[4], '%d-%b-%Y') AS DATE) AS video_release_date,
            CASE WHEN f[5] = '' THEN NULL ELSE f[5] END AS url,
            list_transform(f[6:24], lambda x: CAST(x AS TINYINT)) AS genre_flags
            FROM latest)
SELECT * FROM updates
UNION ALL
SELECT movie_id, title, release_date, video_release_date, url, genre_flags FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM updates)
"""


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivered catalogue lines to ``movies``; invalid lines are set aside."""
    out = new_output_dir(spark, "movie_catalog")
    merged, rejected = upsert_catalogue(
        read_table(spark, data_dir, "movies"), read_lines_table(spark, data_dir, "movie_lines")
    )
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return save_table(merged, f"{out}/catalogue")
