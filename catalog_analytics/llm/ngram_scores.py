"""Language-model scores: log probabilities of whole texts under word pairs counted in the corpus.

The probability of a word after another is its pair's share of the first word's
occurrences, smoothed towards the word's own frequency:
``(pairs + PRIOR * p(word)) / (occurrences of the first word + PRIOR)``, where ``p`` is the
base model, an add-0.1 estimate over single words. A text ends with an end token, which
also stands before the first word.

Nothing about the corpus is held in one place. Texts are read once and become chunks of
numbered words. A chunk asks each shard for the pairs and words that belong there, once
each however often they occur, and sends its own training counts along. A shard adds up
the counts of all chunks, builds a trie of them and answers. Pairs are dealt by the hash
of both words, so the pairs of a frequent word are spread over all shards. Chunks and
shards keep their size as the corpus grows.

A trie has two levels of ascending numbers in Elias-Fano form, the first words and their
followers, with pointers from one to the other and one byte per pair for its quantised log
count. Followers are stored relative to their first word, which makes the whole level
ascend. All levels are flat bytes, read in place.

Words are known by 64-bit hashes and pairs by 32 bits of each word. Null texts count as
empty and have one token, the end. Repeated rows are scored alike and each counts in training.
Without training texts every word has the same probability.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.session import work_dir

CHUNK_TOKENS = 4_000_000
PRIOR = 200.0
ADDED = 0.1  # to each word's count in the base model
STEPS = 8  # quantisation steps for a doubling of a pair's count
_LOW = np.uint64(32)


class Ascending:
    """Ascending 64-bit numbers in Elias-Fano form.

    The lower bytes are stored as they are. The upper parts are bits: a one for each number,
    a zero wherever the upper part grows by one.
    """

    def __init__(self, packed: bytes) -> None:
        self.size, self.low_bytes = np.frombuffer(packed, np.int64, 2).tolist()
        cut = 16 + self.size * self.low_bytes
        low = np.zeros((self.size, 8), np.uint8)
        low[:, : self.low_bytes] = np.frombuffer(packed, np.uint8, cut - 16, 16).reshape(self.size, self.low_bytes)
        self.low = low.view("<u8").ravel()
        self.bits = np.unpackbits(np.frombuffer(packed, np.uint8, offset=cut))

    @staticmethod
    def pack(numbers: np.ndarray) -> bytes:
        numbers = numbers.astype("<u8")
        top, n = int(numbers[-1]) if len(numbers) else 0, len(numbers)
        low_bytes = next(b for b in range(9) if top >> 8 * b <= n)
        low = numbers.view(np.uint8).reshape(n, 8)[:, :low_bytes].tobytes()
        ones = Ascending._upper(numbers, low_bytes) + np.arange(n)
        bits = np.zeros(n + (top >> 8 * low_bytes) + 1, np.uint8)
        bits[ones] = 1
        return np.array([n, low_bytes]).tobytes() + low + np.packbits(bits).tobytes()

    @staticmethod
    def _upper(numbers: np.ndarray, low_bytes: int) -> np.ndarray:
        upper = numbers >> np.uint64(8 * low_bytes) if low_bytes < 8 else np.zeros(len(numbers), np.uint64)
        return np.minimum(upper, np.uint64(2**62)).astype(np.int64)

    def all(self) -> np.ndarray:
        upper = np.flatnonzero(self.bits) - np.arange(self.size)
        return self.low | (upper.astype(np.uint64) << np.uint64(8 * self.low_bytes)) if self.low_bytes < 8 else self.low

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number not below each wanted one, and whether it is equal."""
        upper = self._upper(wanted, self.low_bytes)
        zeros = np.flatnonzero(self.bits == 0)
        ends = np.append(zeros - np.arange(len(zeros)), self.size)
        known = np.minimum(upper, len(zeros))
        start, end = np.where(upper > 0, ends[np.maximum(np.minimum(upper - 1, len(zeros)), 0)], 0), ends[known]
        low = wanted & np.uint64(2 ** (8 * self.low_bytes) - 1)
        stop = end.copy()
        for _ in range(int((end - start).max(initial=0)).bit_length()):
            middle = (start + stop) // 2
            below = (start < stop) & (self.low[np.minimum(middle, self.size - 1)] < low)
            start, stop = np.where(below, middle + 1, start), np.where(below, stop, np.where(start < stop, middle, stop))
        equal = start < end
        equal[equal] = self.low[start[equal]] == low[equal]
        return start, equal


class Trie(NamedTuple):
    """Pairs of words with their quantised counts."""

    first: Ascending
    starts: np.ndarray
    followers: Ascending
    codes: np.ndarray

    @staticmethod
    def build(pairs: np.ndarray, counts: np.ndarray) -> Trie:
        first, starts = np.unique(pairs >> _LOW, return_index=True)
        place = np.repeat(np.arange(len(first)), np.diff(starts, append=len(pairs))).astype(np.uint64)
        followers = place << _LOW | pairs & np.uint64(2**32 - 1)
        pointers = Ascending.pack(np.append(starts, len(pairs)))
        codes = np.minimum(1 + np.rint(STEPS * np.log2(counts)), 255).astype(np.uint8)
        return Trie(Ascending(Ascending.pack(first)), Ascending(pointers).all().astype(np.int64), Ascending(Ascending.pack(followers)), codes)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The code of each pair, 0 if it never occurred."""
        place, known = self.first.find(pairs >> _LOW)
        found = np.zeros(len(pairs), np.uint8)
        place = place[known]
        at, equal = self.followers.find(place.astype(np.uint64) << _LOW | pairs[known] & np.uint64(2**32 - 1))
        equal &= at < self.starts[place + 1]
        own = np.zeros(len(place), np.uint8)
        own[equal] = self.codes[at[equal]]
        found[known] = own
        return found


def _numbered_texts(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Chunks of whole texts whose words are replaced by numbers, in order of their first occurrence."""
    base = TaskContext.get().partitionId() << 32

    def fresh() -> defaultdict:
        known = defaultdict()
        known.default_factory = known.__len__
        known[b""]  # the end token is number 0
        return known

    known, texts, held, size, made = fresh(), [], [], 0, 0

    def chunk() -> pa.RecordBatch:
        keys = pa.concat_arrays([part.column("key") for part in held])
        training = pa.concat_arrays([part.column("training") for part in held]).to_numpy(zero_copy_only=False)
        words = np.array([xxhash.xxh3_64_intdigest(word) for word in known], np.uint64)
        # Bytes of equal weight together, as the upper ones are mostly zero.
        numbers = np.concatenate(texts).view(np.uint8).reshape(-1, 4).T.tobytes()
        sizes = np.array([len(t) for t in texts], np.int64)
        columns = [pa.array([base + made]), pa.ListArray.from_arrays([0, len(keys)], keys), pa.array([int(sizes.sum())])]
        columns += [pa.array([part.tobytes()]) for part in (sizes, training.astype(bool), words)] + [pa.array([numbers])]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "keys", "n_tokens", "sizes", "training", "words", "numbers"])

    for batch in batches:
        start = 0
        for k, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            words = (text or b"").lower().split()
            words.append(b"")
            texts.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
            size += len(words)
            if size >= limit:
                held.append(batch.slice(start, k + 1 - start))
                yield chunk()
                known, texts, held, size, made, start = fresh(), [], [], 0, made + 1, k + 1
        held.append(batch.slice(start))
    if texts:
        yield chunk()


def _dealt(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``keys`` by shard, then value, and where each shard starts in it."""
    shard = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(shards)
    order = np.lexsort((keys, shard))
    return order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, ascending, and the place of each value among them, in half the memory that ``np.unique`` takes."""
    order = np.argsort(values)
    values = values[order]
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    values = values[fresh]
    at = np.empty(len(order), np.int32)
    at[order] = np.cumsum(fresh, dtype=np.int32) - 1
    return values, at


class Chunk:
    """The words and pairs of one chunk: which there are, and which one stands at each token."""

    def __init__(self, row: dict) -> None:
        self.words = np.frombuffer(row["words"], np.uint64)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        self.numbers = np.frombuffer(row["numbers"], np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()
        self.training = np.repeat(np.frombuffer(row["training"], bool), self.sizes)
        # Every text ends with the end token, so that also stands before the next one, and before the first.
        pairs = np.roll(self.numbers, 1).astype(np.int64)
        pairs *= len(self.words)
        pairs += self.numbers
        pairs, self.pair_at = _distinct(pairs)
        self.before, self.after = np.divmod(pairs, len(self.words))
        self.pairs = self.words[self.before] >> _LOW << _LOW | self.words[self.after] >> _LOW

    def counts(self, at: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(at[self.training], minlength=n)


def _questions(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """What each chunk asks each shard, with its training counts."""
    for batch in batches:
        # One chunk at a time, as a batch may hold several.
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            chunk, parts = Chunk(row), []
            for keys, at in ((chunk.pairs, chunk.pair_at), (chunk.words, chunk.numbers)):
                order, starts = _dealt(keys, shards)
                parts.append((keys[order], chunk.counts(at, len(keys))[order], starts))
            sent = []
            for shard in range(shards):
                cut = [(keys[starts[shard] : starts[shard + 1]], counts[starts[shard] : starts[shard + 1]]) for keys, counts, starts in parts]
                if any(len(keys) for keys, _ in cut):
                    packed = [part for keys, counts in cut for part in (Ascending.pack(keys), counts.astype(np.uint32).tobytes())]
                    sent.append((shard, row["chunk"], *packed))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sent)], ["shard", "chunk", "pairs", "pair_counts", "words", "word_counts"])


def _total(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of the training texts and their counts over all chunks."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    keys, counts = keys[counts > 0], counts[counts > 0].astype(np.int64)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _answers(asked: pa.Table) -> pa.Table:
    """One shard's answers: the codes of pairs and the exact counts of words, in the order of the question."""
    unpacked = lambda name: [Ascending(part).all() for part in asked[name].to_pylist()]
    numbers = lambda name: [np.frombuffer(part, np.uint32) for part in asked[name].to_pylist()]
    pairs, words = unpacked("pairs"), unpacked("words")
    trie = Trie.build(*_total(pairs, numbers("pair_counts")))
    vocabulary, counts = _total(words, numbers("word_counts"))
    level = Ascending(Ascending.pack(vocabulary))

    def word_counts(wanted: np.ndarray) -> bytes:
        place, known = level.find(wanted)
        found = np.zeros(len(wanted), np.int64)
        found[known] = counts[place[known]]
        return found.tobytes()

    n = asked.num_rows
    return pa.table({
        "chunk": asked["chunk"], "shard": asked["shard"], "codes": [trie.find(part).tobytes() for part in pairs], "counts": [word_counts(part) for part in words],
        "vocabulary": [len(vocabulary)] * n, "training": [int(counts.sum())] * n,
    })


def score(docs: DataFrame, training: Column, key: str = "doc_id", text_col: str = "text", chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """One row per text: ``key, n_tokens, n_known, train_tokens, base_score, score``, learned from the ``training`` rows.

    ``n_known`` counts the tokens that occur in training texts, and ``train_tokens`` all
    tokens of these. Scores are log10 probabilities. Texts are taken in lower case (A-Z only)
    and split at white space.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "ngram-scores")
    plain = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    key_type = plain.schema["key"].dataType.simpleString()
    kind = f"chunk long, keys array<{key_type}>, n_tokens long, sizes binary, training binary, words binary, numbers binary"
    plain.mapInArrow(lambda batches: _numbered_texts(batches, chunk_tokens), kind).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = spark.read.schema(kind).parquet(f"{folder}/chunks")
    shards = max(1, math.ceil((chunks.agg(F.sum("n_tokens")).first()[0] or 0) / chunk_tokens))

    asked = chunks.mapInArrow(lambda batches: _questions(batches, shards), "shard long, chunk long, pairs binary, pair_counts binary, words binary, word_counts binary")
    answer_kind = "chunk long, shard long, codes binary, counts binary, vocabulary long, training long"
    asked.groupBy("shard").applyInArrow(_answers, answer_kind).write.parquet(f"{folder}/answers")
    answers = spark.read.schema(answer_kind).parquet(f"{folder}/answers")
    sums = answers.select("shard", "vocabulary", "training").distinct().agg(F.sum("vocabulary"), F.sum("training")).first()
    vocabulary, trained = sums[0] or 0, sums[1] or 0

    def scores(own: pa.Table, answered: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        chunk, answered = Chunk(row), answered.sort_by("shard")
        codes, counts = np.empty(len(chunk.pairs), np.uint8), np.empty(len(chunk.words), np.int64)
        codes[_dealt(chunk.pairs, shards)[0]] = np.frombuffer(b"".join(answered["codes"].to_pylist()), np.uint8)
        counts[_dealt(chunk.words, shards)[0]] = np.frombuffer(b"".join(answered["counts"].to_pylist()), np.int64)
        alone = (counts + ADDED) / (trained + ADDED * (vocabulary + 1))
        pairs = np.where(codes > 0, np.exp2((codes.astype(float) - 1) / STEPS), 0.0)
        joint = np.log10((pairs + PRIOR * alone[chunk.after]) / (counts[chunk.before] + PRIOR))
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        over = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "key": own["keys"].combine_chunks().flatten(), "n_tokens": chunk.sizes, "n_known": over((counts > 0)[chunk.numbers].astype(np.int64)),
            "train_tokens": np.full(len(starts), trained), "base_score": over(np.log10(alone)[chunk.numbers]), "score": over(joint[chunk.pair_at]),
        })

    found = f"key {key_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = chunks.drop("n_tokens").groupBy("chunk").cogroup(answers.select("chunk", "shard", "codes", "counts").groupBy("chunk")).applyInArrow(scores, found)
    return scored.withColumnRenamed("key", key)
