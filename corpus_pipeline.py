"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes every
stage's result as Parquet to the shared folder and gives it to the next stage as ``docs``,
so a failed run loses one stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import bpe
from reelstats.llm.decontaminate import find_benchmark_passages
from reelstats.llm.quality import fit_quality_model, with_quality
from reelstats.llm.queries import trusted_ids
from reelstats.llm.simhash import near_duplicate_groups
from reelstats.llm.substrings import remove_repeated_passages
from reelstats.session import new_output_dir, ship_library


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that break their language's limits under a model of trusted text."""
    ship_library(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality_model(docs, trusted_ids(labels))
    return with_quality(docs, model).where("accepted").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group, and one copy of repeated rows.

    Documents without an id can't be named as copies and stay.
    """
    ship_library(spark)
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages of 13 or more words that an earlier document holds, and documents left without words."""
    ship_library(spark)
    found = remove_repeated_passages(docs, window=13).where("n_removed = 0 or n_removed < n_words")
    text = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return found.withColumns(text).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    ship_library(spark)
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)
    return found.where(F.size("benchmark_hits.spans") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    ship_library(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = docs.withColumn("packed", bpe.encode_texts(F.col("text"), ranks))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return docs.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("packed") / 4).cast("long").alias("n_tokens"),
        bpe.ids_array(F.col("packed")).alias("ids"),
        (bpe.decode_ids(F.col("packed"), ranks) == text).alias("decodes"),
    )


STAGES = [
    ("text quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
