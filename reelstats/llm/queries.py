"""The corpus operators applied to the whole tables of a data folder, with production settings.

Every function takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import bpe, minhash, simhash, word_bpe
from reelstats.llm.collocations import collocations
from reelstats.llm.decontaminate import find_benchmark_passages
from reelstats.llm.html_text import extract_main_text
from reelstats.llm.quality import fit_quality_model, with_quality
from reelstats.llm.sharding import interleaved_shards
from reelstats.llm.substrings import remove_repeated_passages
from reelstats.llm.token_counts import count_tokens
from reelstats.llm.url_reputation import UrlRule, judge_urls
from reelstats.llm.whitening import fixed_point, whiten
from reelstats.session import ship_library

URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes it again, with digests of the ids and of the decoded bytes."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = _table(spark, data_dir, "documents").select("doc_id", bpe.encode_texts(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: every document with its fingerprint and the smallest id of its group."""
    found = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark's items, and in which."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, _table(spark, data_dir, "benchmark"), window=10)
    n_hit = F.aggregate("benchmark_hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "benchmark_hits", n_hit.alias("n_hit")).select(
        "doc_id",
        "benchmark_hits.n_words",
        "n_hit",
        F.size("benchmark_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_hits.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 13 or more words that earlier ones hold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    found = remove_repeated_passages(docs, window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "kept_text")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents that every label calls good and none calls toxic."""
    votes = labels.groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("toxic").alias("toxic"))
    return votes.where("good = 1 and toxic = 0").select("doc_id")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document under a model of trusted text, and whether its language's limit accepts it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_quality_model(docs, trusted_ids(_table(spark, data_dir, "labels")))
    return with_quality(docs, model).select("doc_id", "lang", "perplexity", "max_perplexity", "accepted")


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, each with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleaved_shards(rows, "doc_id", "source", n_shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of the document with its second half overwritten by the next."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = minhash.edited_by_next(minhash.with_fingerprint(docs, "text"), "doc_id", "text", "fingerprint")
    docs = minhash.with_fingerprint(docs, "edited_text", "edited_fingerprint")
    fingerprint = F.col("fingerprint")
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        minhash.likeness(fingerprint, F.col("edited_fingerprint")).alias("near_edited"),
        minhash.likeness(fingerprint, F.coalesce("next_fingerprint", F.lit(""))).alias("near_next"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to use every page, by URL rules and by the reputation of its host.

    Labels name pages by the same ids as documents; a page is good if its label calls it good and not toxic.
    """
    labels = _table(spark, data_dir, "labels")
    good = F.when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).otherwise(0)
    outcomes = labels.where("quality is not null").select(F.col("doc_id").alias("page_id"), good.alias("good"))
    return judge_urls(_table(spark, data_dir, "pages"), outcomes, URL_RULES)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 1,024."""
    n_tokens = count_tokens(F.col("text"), _tokenizer_file("byte_bpe_50k.json"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = _table(spark, data_dir, "documents").select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def word_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document with a vocabulary of lower-case words and decodes it again, with digests of both."""
    path = _tokenizer_file("word_bpe_49k.json")
    ids = word_bpe.encode_words(F.col("text"), path)
    encoded = _table(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(word_bpe.decode_words(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the 32 strongest components, each scaled to variance one."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    return whiten(vectors, "vec_id", "vector", components=32)


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, data_dir, "documents"), at_least=30, kept_percent=80, top=2000)
