"""Encoding and token counts against the libraries they stand for."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstats.llm import bpe, queries, word_bpe
from reelstats.llm.token_counts import ChunkCounter, count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "the", "ing", "É", "中", "😀", " ", "  ", "\n", "\t", "\r\n", "'s", "'ll", "12", ".", ",", "!!", "--",
         "\x00", " ", "<|endoftext|>", "<|endo"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up strings of odd parts, with null, empty, repeated and very long ones."""
    draw = random.Random(7)
    rows = ["".join(draw.choices(PARTS, k=draw.randint(1, 25))) for _ in range(1500)]
    rows += [None, "", " ", "same text", "same text", "word " * 40_000, "x" * 20_000, "long É text, " * 200_000]
    return spark.createDataFrame(list(enumerate(rows)), "id int, text string").repartition(3).cache()


def test_ids_equal_the_library_and_decode_to_the_text(texts):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    encoded = texts.withColumn("ids", bpe.encode_texts(F.col("text"), path))
    for row in encoded.withColumn("decoded", bpe.decode_ids(F.col("ids"), path)).collect():
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_spans_of_split_characters_overlap(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    row = spark.createDataFrame([("a 😀x",)], "text string").select(bpe.encode_texts(F.col("text"), path).alias("ids"))
    row = row.select(bpe.token_spans(F.col("ids"), path).alias("spans"), bpe.ids_array(F.col("ids")).alias("ids")).first()
    assert len(row.spans) == len(row.ids)
    assert row.spans[0] == (0, 1) and row.spans[-1] == (3, 4)
    assert {tuple(s) for s in row.spans[1:-1]} <= {(1, 2), (2, 3), (1, 3)}


def test_token_counts_equal_the_library(texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in texts.withColumn("n", count_tokens(F.col("text"), path)).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_chunks_may_end_at_any_byte():
    """Made-up texts cut in two at every byte, and into pieces of a few bytes."""
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))

    def tokens(text: str) -> int:
        return len(library.encode(text, add_special_tokens=False).ids)

    draw = random.Random(11)
    texts = ["", " ", "one two  three 中文 É😀 it's<|endoftext|> x", "nospaceatall" * 5, "中文字" * 9]
    texts += [" ".join(draw.choices(PARTS + ["word", "it's", "x9"], k=12)) for _ in range(40)]
    chunks = ChunkCounter(tokens)
    for text in texts:
        data, n = text.encode(), tokens(text)
        for cut in range(len(data) + 1):
            assert chunks.total([chunks.chunk_map(data[:cut]), chunks.chunk_map(data[cut:])]) == n
        for size in (1, 3, 7, 20):
            assert ChunkCounter(tokens, chunk_bytes=size).text_tokens(text) == n


def test_word_ids_equal_the_library(texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoded = texts.withColumn("ids", word_bpe.encode_words(F.col("text"), path))
    for row in encoded.withColumn("decoded", word_bpe.decode_words(F.col("ids"), path)).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_a_pair_that_a_merge_creates_can_go_first():
    """Made-up merges in which "ab" + "a" ranks before "a" + "b"."""
    names = ["a", "b", "ab", "aba"]
    merges = word_bpe.PairMerges({n: i for i, n in enumerate(names)}, [("ab", "a"), ("a", "b")])
    merged = merges.apply([[0, 1, 0, 1], [], [1, 0], [0, 1, 0, 1, 0]])
    assert [np.frombuffer(ids, np.int32).tolist() for ids in merged] == [[3, 1], [], [1, 0], [3, 1, 0]]


def test_word_encoder_forgets_without_changing_ids():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    texts = [f"word{i} Word{i + 1}\n<|endoftext|>" for i in range(50)]
    small, large = word_bpe.WordEncoder(content, limit=20), word_bpe.WordEncoder(content)
    assert [small.encode([t])[0] for t in texts] == large.encode(texts)


def test_word_round_trip_of_the_documents(spark, sf0001):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found = {r.doc_id: r for r in queries.word_bpe_round_trip(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        assert list(found[doc_id]) == [doc_id, len(ids), *digests]
