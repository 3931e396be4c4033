"""Token counts by rank-synchronous merging of ragged arrays.

All new pieces of a batch of texts lie in one flat array of symbols with a piece
number beside each. In every round, each piece finds its lowest-ranked adjacent pair
and merges all its occurrences at once; pieces without a pair drop out. Ranks are kept
between rounds and found anew only beside merged places. Rounds look only at the
lowest-ranked pairs of the batch until these are used up, so a very long piece is not
read again for each of its ranks. What survives in a piece is its number of tokens.

Null and empty texts have 0 tokens. The vocabulary's special strings count as one
token each and separate the pieces around them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from catalog_analytics.llm.byte_bpe import SPLIT_PATTERN

VOCABULARY_FILE = "byte_bpe_50k.json"
_CACHED_PIECES = 1_000_000
_WINDOW = 4096  # fewest pairs looked at together
_NONE = np.iinfo(np.int64).max


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _printable_bytes() -> list[str]:
    """How byte-level vocabularies write bytes 0 to 255: printable ones as themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Counter:
    """One vocabulary in a Python worker, with the counts of pieces met before."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids, merges = stored["model"]["vocab"], stored["model"]["merges"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        self.size = max(ids.values()) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.key_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.bytes = np.array([ids[c] for c in _printable_bytes()], np.int64)
        special = [token["content"] for token in stored["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ranks[at], _NONE)

    def survivors(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each (non-empty) piece."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        symbols = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner, end = np.repeat(np.arange(len(pieces)), lengths), len(symbols)
        # The last entry of these arrays closes the ring of places; it belongs to no piece.
        following, before = np.arange(1, end + 2), np.arange(-1, end)
        following[end], before[0] = 0, end
        symbols, owner, rank = np.r_[symbols, 0], np.r_[owner, -1], np.full(end + 1, _NONE)
        counts = lengths.copy()

        def rank_again(places: np.ndarray) -> None:
            right = following[places]
            rank[places] = np.where(owner[places] == owner[right], self.ranks(symbols[places], symbols[right]), _NONE)

        rank_again(np.arange(end))
        while len(waiting := np.flatnonzero(rank != _NONE)):
            ranks = rank[waiting]
            share = max(_WINDOW, len(waiting) // 16)
            limit = np.partition(ranks, share)[share] if share < len(waiting) else _NONE - 1
            near = waiting[ranks <= limit]
            while len(near):
                ranks, own = rank[near], owner[near]
                starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                lowest = np.minimum.reduceat(ranks, starts)
                places = near[ranks == np.repeat(lowest, np.diff(np.r_[starts, len(near)]))]
                # In a run such as "aaaa" neighbouring hits overlap: every other one counts, from the left.
                order = np.arange(len(places))
                first = np.maximum.accumulate(np.where(np.r_[True, following[places[:-1]] != places[1:]], order, 0))
                places = places[(order - first) % 2 == 0]
                gone = following[places]
                symbols[places] = self.merged[rank[places]]
                rank[gone] = _NONE
                following[places] = following[gone]
                before[following[gone]] = places
                np.subtract.at(counts, owner[places], 1)
                left = before[places]
                far = left[rank[left] > limit]
                rank_again(np.concatenate([places, left]))
                near = near[rank[near] <= limit]
                joining = far[rank[far] <= limit]
                if len(joining):
                    near = np.sort(np.concatenate([near, joining]), kind="stable")
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        totals = []
        for start in range(0, len(texts), 512):
            split = []
            for text in texts[start : start + 512]:
                parts = self.special.split(text or "")
                split.append((len(parts) - 1, self.split(parts[0]) if len(parts) == 1 else [p for part in parts for p in self.split(part)]))
            new = list(set().union(*(pieces for _, pieces in split)).difference(self.known))
            if new:
                self.known.update(zip(new, self.survivors([piece.encode() for piece in new]).tolist()))
            totals += [special + sum(map(self.known.__getitem__, pieces)) for special, pieces in split]
            if len(self.known) > _CACHED_PIECES:
                self.known.clear()
        return totals


@cache
def counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(text: Column, vocabulary_path: str | None = None) -> Column:
    """The number of tokens of a text. The vocabulary file must be readable on every executor."""
    path = vocabulary_path or default_vocabulary_path()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(counter(path).count(list(batch)), dtype="int64")

    return count(text)
