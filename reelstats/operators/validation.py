"""Which typed rating rows are fit for analysis.

A row is valid when ``user_id``, ``movie_id`` and ``rating`` are present and the
rating is a number (not NaN). ``ts`` may be missing. Out-of-range ratings and
repeated rows stay: they are data, and every count includes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.schema import MOVIE, RATING, USER


def is_valid_rating() -> Column:
    """True for rows with both ids and a non-NaN rating."""
    return (
        F.col(USER).isNotNull()
        & F.col(MOVIE).isNotNull()
        & F.col(RATING).isNotNull()
        & ~F.isnan(F.col(RATING))
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """The valid rows of a ratings table, unchanged, repeats kept."""
    return ratings.where(is_valid_rating())


@dataclass(frozen=True)
class ValidatedRatings:
    """Valid rows and the quarantine of invalid rows, both drawn from ``source``."""

    valid: DataFrame
    invalid: DataFrame
    source: DataFrame

    def counts(self) -> dict[str, int]:
        """Numbers of valid and invalid rows, from one aggregate pass over the table."""
        row = self.source.agg(
            F.count(F.when(is_valid_rating(), 1)).alias("valid"),
            F.count(F.when(~is_valid_rating(), 1)).alias("invalid"),
        ).first()
        return {"valid": row["valid"], "invalid": row["invalid"]}


def validate_ratings(ratings: DataFrame, on_error: str = "drop") -> ValidatedRatings:
    """Split ratings into valid rows and a quarantine of rows with missing ids or ratings.

    Under ``on_error='fail'`` any invalid row fails the job instead; the check is a
    filter, so it runs whatever columns the caller reads later.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    invalid = ratings.where(~F.coalesce(is_valid_rating(), F.lit(False)))
    if on_error == "fail":
        valid = ratings.where(
            F.when(is_valid_rating(), F.lit(True)).otherwise(
                F.raise_error(F.lit("invalid rating row: missing id or rating, or NaN rating"))
            )
        )
    else:
        valid = valid_ratings(ratings)
    return ValidatedRatings(valid=valid, invalid=invalid, source=ratings)
