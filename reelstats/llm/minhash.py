"""Document fingerprints by one-permutation MinHash, in built-in functions only.

Every word shingle is hashed once. The top bits of a hash choose its bin, and each bin
keeps its smallest hash. An empty bin borrows from another, found by probing bins in an
order of its own, so two texts that share the lender share the loan. Four low-order bits
of each bin are stored, one hex digit; likeness corrects for digits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.ranking import with_positions

BINS = 128
_SHIFT = 57  # the top 7 bits of a hash choose one of 128 bins
_PROBES = 8
_DIGIT = 16.0


def with_fingerprint(df: DataFrame, text_col: str, name: str = "fingerprint", shingle_words: int = 5) -> DataFrame:
    """Adds the fingerprint of each whole text, 128 hex digits.

    White space parts words; a text of fewer words is one shingle. Null and wordless texts
    have the empty fingerprint. Equal texts have equal fingerprints.
    """
    words = F.filter(F.split(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    last = F.greatest(F.size("_words") - shingle_words, F.lit(0))
    shingles = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(shingle_words)])
    )
    df = df.withColumn("_hashes", F.when(F.size("_words") > 0, F.sort_array(shingles)).otherwise(F.array().cast("array<bigint>")))
    first_of_bin = F.filter(
        "_hashes",
        lambda x, i: (i == 0) | (F.shiftright(x, _SHIFT) != F.shiftright(F.get("_hashes", i - 1), _SHIFT)),
    )
    df = df.withColumn("_least", first_of_bin)
    df = df.withColumn("_filled", F.transform("_least", lambda x: F.shiftright(x, _SHIFT).cast("int") + BINS // 2))
    return df.withColumn(name, _digits()).drop("_words", "_hashes", "_least", "_filled")


def _digits() -> Column:
    def held(bin_: Column) -> Column:
        at = F.array_position("_filled", bin_)
        return F.when(at > 0, F.get("_least", (at - 1).cast("int")))

    def probe(bin_: Column, k: int) -> Column:
        return F.pmod(F.hash(bin_, F.lit(k)), F.lit(BINS))

    def nearest(bin_: Column) -> Column:  # when all probes fail: the filled bin that comes first in the bin's own order
        lenders = F.transform("_least", lambda x: F.struct(F.hash(bin_, F.shiftright(x, _SHIFT)).alias("order"), x.alias("x")))
        return F.array_min(lenders)["x"]

    def digit(bin_: Column) -> Column:
        value = F.coalesce(held(bin_), *[held(probe(bin_, k)) for k in range(_PROBES)], nearest(bin_))
        return F.hex(value.bitwiseAND(F.lit(15)))

    joined = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), digit), "")
    return F.when(F.size("_least") > 0, F.lower(joined)).otherwise("")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprinted texts, 0 to 1; empty texts are like each other only."""
    places = F.sequence(F.lit(1), F.lit(BINS))
    same = F.size(F.filter(places, lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1)))) / BINS
    corrected = F.greatest((same - 1 / _DIGIT) / (1 - 1 / _DIGIT), F.lit(0.0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(corrected)


def edited_by_next(df: DataFrame, id_col: str, text_col: str, *carried: str) -> DataFrame:
    """Each text with its second half overwritten by the start of the next text, by descending id.

    Returns the id, text and carried columns, ``edited_text``, and ``next_<column>`` for each
    carried column. The text after the last is the first. Of rows with the same id the one with
    the smallest text comes next. Rows with a null id are nobody's next and have none: their
    second half is cut off. Ids are longs above the smallest long, which stands for null here.
    Ids are ordered by a distributed sort; whole texts are shuffled by id once, and only the
    characters needed go on to the row before.
    """
    no_id = F.lit(-(1 << 63))
    # both sides of the join below read the same columns without a null check, so they share one shuffle
    rows = df.select(F.coalesce(F.col(id_col), no_id).alias("_id"), text_col, *carried)
    half = F.floor(F.length(text_col) / 2).cast("int")
    ids = with_positions(df.select(F.col(id_col).alias("id")).where("id is not null").distinct(), F.col("id").desc())
    n = F.lit(max(1, ids.count()))
    order = ids.select("id", F.pmod(F.col("position") + 1, n).alias("position"))
    order = order.join(ids.select(F.col("id").alias("next_id"), "position"), "position").select("id", "next_id")
    needed = df.groupBy(F.col(id_col).alias("id")).agg(F.max(half).alias("_needed"))
    wanted = order.join(needed, "id").select(F.col("id").alias("_for"), "next_id", "_needed")
    start = F.substring(F.col(text_col), F.lit(1), F.col("_needed"))
    given = F.struct(start.alias("_start"), *[F.col(c).alias(f"next_{c}") for c in carried])
    starts = rows.join(wanted, F.col("_id") == F.col("next_id")).groupBy("_for").agg(F.min(given).alias("_given"))
    joined = rows.join(starts, F.col("_id") == F.col("_for"), "left")
    own = F.substring(F.col(text_col), F.lit(1), F.length(text_col) - half)
    taken = F.substring(F.coalesce("_given._start", F.lit("")), F.lit(1), half)
    return joined.select(
        F.nullif("_id", no_id).alias(id_col),
        text_col,
        *carried,
        F.concat(own, taken).alias("edited_text"),
        *[F.col(f"_given.next_{c}") for c in carried],
    )
