"""Byte-level byte-pair encoding with a hierarchical-bitmap rank queue, and decoding.

A text is split by a pattern, and each piece is merged on its own. The pieces'
symbols form a linked list. For every merge rank there is a bucket of the places
where that merge is possible; a bitmap marks the non-empty buckets and a second,
smaller one its non-empty words, so find-first-set on two integers gives the next
rank. Entries whose pair has changed since are skipped. A merge touches only its
neighbours, so a piece of n bytes takes about n log n steps, however long it is.

Null and empty texts have no ids. Decoding the ids of a text gives its UTF-8 bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalog_analytics.llm.caches import trim

#: How the public 50k byte-level vocabularies split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
_CACHED_PIECES = 300_000


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class RankQueue:
    """Places by merge rank; :meth:`pop` gives the leftmost place of the lowest rank.

    An emptied queue can be used again.
    """

    __slots__ = ("buckets", "words", "summary")

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list[int] | None] = [None] * ranks
        self.words = [0] * (ranks // 256 + 1)  # a bit for each non-empty bucket
        self.summary = 0  # a bit for each non-zero word

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, place)
            return
        self.buckets[rank] = [place]
        word = rank >> 8
        if not self.words[word]:
            self.summary |= 1 << word
        self.words[word] |= 1 << (rank & 255)

    def pop(self) -> tuple[int, int]:
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        self.buckets[rank] = None
        bits &= bits - 1
        self.words[word] = bits
        if not bits:
            self.summary &= self.summary - 1
        return rank, bucket[0]


def merge(piece: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """The ids of one piece: the lowest-ranked adjacent pair is merged until none is left."""
    rank_of, push = ranks.get, queue.push
    whole = rank_of(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    end = list(range(1, n + 1))  # a symbol at i covers piece[i:end[i]]; its successor starts at end[i]
    before = list(range(-1, n))
    pair_rank = [rank_of(piece[i : i + 2]) for i in range(n - 1)]  # rank of the symbol at i with its successor
    pair_rank.append(None)
    for i, rank in enumerate(pair_rank):
        if rank is not None:
            push(rank, i)
    while queue.summary:
        rank, i = queue.pop()
        if pair_rank[i] != rank:
            continue
        gone = end[i]
        after = end[i] = end[gone]
        pair_rank[gone] = pair_rank[i] = None
        if after < n:
            before[after] = i
            rank = pair_rank[i] = rank_of(piece[i : end[after]])
            if rank is not None:
                push(rank, i)
        left = before[i]
        if left >= 0:
            rank = pair_rank[left] = rank_of(piece[left:after])
            if rank is not None:
                push(rank, left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Encoder:
    """One vocabulary in a Python worker, with the packed ids of pieces met before."""

    def __init__(self, path: str, pattern: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.queue = RankQueue(max(self.tokens) + 1)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        pieces, known = self.split(text or ""), self.known
        for piece in set(pieces).difference(known):
            known[piece] = np.array(merge(piece.encode(), self.ranks, self.queue), np.int32).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)
        trim(known, _CACHED_PIECES)
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def encoder(path: str, pattern: str = SPLIT_PATTERN) -> Encoder:
    return Encoder(path, pattern)


def map_texts(
    docs: DataFrame,
    make: Callable[[Encoder, str | None], tuple],
    fields: str,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    ranks_path: str | None = None,
) -> DataFrame:
    """The columns ``keep`` and, for each text, the ``fields`` that ``make(encoder, text)`` returns.

    Texts pass through a Python worker a few hundred at a time. The file of ranks must be
    readable on every executor; the fields' names must differ from the kept columns'.
    """
    path = ranks_path or default_ranks_path()
    kept = docs.select(*keep)
    made = StructType.fromDDL(fields)
    types = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                columns = zip(*[make(own, text) for text in part.column(part.num_columns - 1).to_pylist()])
                arrays = [pa.array(column, field.type) for column, field in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], [*part.schema.names[:-1], *types.names])

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, StructType([*kept.schema.fields, *made.fields]))


def encode(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """The columns ``keep`` and the texts' ``token_ids``."""
    return map_texts(docs, lambda own, text: (own.encode(text),), "token_ids array<int>", keep, text_col, ranks_path)


def decode(ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that token ids stand for; null if the ids are null."""
    path = ranks_path or default_ranks_path()

    @F.pandas_udf("binary")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if own is None else encoder(path).decode(own) for own in batch], dtype=object)

    return tokens(ids)
