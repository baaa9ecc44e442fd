"""DataFrame operators: validation, aggregates, rankings, lookups, sketches, merges, recommender."""

from reelstats.operators.aggregates import (
    catalog_size,
    movie_counts,
    movie_stats,
    movie_totals,
    rating_histogram,
    with_mean,
)
from reelstats.operators.lookup import with_titles
from reelstats.operators.ranking import top_k, with_position
from reelstats.operators.validation import (
    ValidatedRatings,
    is_valid_rating,
    valid_ratings,
    validate_ratings,
)

__all__ = [
    "ValidatedRatings",
    "catalog_size",
    "is_valid_rating",
    "movie_counts",
    "movie_stats",
    "movie_totals",
    "rating_histogram",
    "top_k",
    "valid_ratings",
    "validate_ratings",
    "with_mean",
    "with_position",
    "with_titles",
]
