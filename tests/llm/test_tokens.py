"""Token ids and counts against the libraries that define them."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from catalog_analytics.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    mixed = ["".join(rng.choice(["a", "b", " ", "  ", "é", "1", "\n", "'s", "<|", "日本", "\u0085", "\x1c"]) for _ in range(200)) for _ in range(80)]
    wide = ["".join(chr(rng.randrange(1, 0x2FFF)) for _ in range(80)) for _ in range(80)]
    return ["", None, "a" * 20_000, "ab" * 5000 + " " * 999, "it's <|endoftext|>fine<|endoftext|>", "\U0001f642 ok", *mixed, *wide, mixed[0]]


def test_ids_match_the_library_and_decode_to_the_text(spark, texts):
    ranks = byte_bpe.encoder(byte_bpe.default_ranks_path()).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "ids int, text string, token_ids string")
    encoded = byte_bpe.encode(docs, keep=["ids"])
    rows = encoded.select("*", byte_bpe.decode(F.col("token_ids")).alias("bytes")).orderBy("ids").collect()
    assert [row.token_ids for row in rows] == [library.encode_ordinary(text or "") for text in texts]
    assert [bytes(row.bytes) for row in rows] == [(text or "").encode() for text in texts]


def test_the_leftmost_pair_of_the_lowest_rank_merges_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    queue = byte_bpe.RankQueue(5)
    assert byte_bpe.merge(b"aaab", ranks, queue) == [2, 3]
    assert byte_bpe.merge(b"aab", ranks, queue) == [4]


def test_counts_match_the_library(spark, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = docs.select("id", token_counts.count_tokens(F.col("text")).alias("n")).orderBy("id").collect()
    assert [row.n for row in rows] == [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]


def test_one_very_long_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    rng = random.Random(12)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(n)) for n in (40_000, 1, 300)]
    library = tokenizers.Tokenizer.from_file(path)
    assert token_counts.counter(path).survivors([word.encode() for word in words]).tolist() == [len(library.encode(word).ids) for word in words]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert byte_bpe.encode(docs).count() == 0
    assert docs.select(token_counts.count_tokens(F.col("text"))).count() == 0
