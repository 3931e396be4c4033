"""Toxicity scores of texts whose insults may be disguised.

A disguised word is read as a noisy copy of a plain one: letters replaced by look-
alikes (``1d10t``), letters set apart (``i d i o t``) or repeated (``idiooot``, ``iiddiioott``). Every
reading of it is a path through a lattice of characters; the Viterbi algorithm finds
the path that is most probable under a letter-trigram model of the corpus, less the
cost of each change. The restored words are then scored by a boosted list of words
and word beginnings, learned from labelled texts.

Words without doubled letters have a single path and are taken as they are. The letter model counts
all texts given; only the word list is fitted on a bounded sample. Null, empty and
wordless texts get the score of a text in which nothing was found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.caches import trim
from catalog_analytics.llm.letters import CODES, TRIGRAMS, letter_codes, trigrams

#: Letters that a character can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "l", "+": "t",
}
CHANGE_COST = 0.5  # of reading one character as another or dropping a repetition, in nats
GAP_COST = 1.0  # of keeping a gap between two letters set apart
TOXIC_SAMPLE, CLEAN_SAMPLE = 1_000, 3_000  # most labelled texts that the word list is fitted on
ROUNDS = 60
_CACHED_TOKENS = 200_000
_SETTLED_EVERY = 64  # steps after which the part that all readings share is set aside

_PUNCTUATION = "\"'`´’‘“”„«»()[]{}<>.,;:?!¿¡…*#%&|/\\~^_-–—=+"
_APART = regex.compile(r"(?<!\S)\S(?:[ ]\S){3,}(?!\S)")
_SEPARATED = regex.compile(r"[\p{L}\p{N}@$](?:[.\-_*·][\p{L}\p{N}@$]){2,}")
_REPEATED = regex.compile(r"(\p{L})\1")
_DISGUISED = regex.compile(r"(?=.*\p{L})[\p{L}" + regex.escape("".join(LOOKALIKES)) + r"]+")


class LetterModel(NamedTuple):
    """Log probability of a letter after two others, as a flat array by trigram number."""

    log_p: np.ndarray


def learn_letters(texts: DataFrame, text_col: str = "text") -> LetterModel:
    """Count the letter trigrams of all texts. At most ``TRIGRAMS`` sums reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(TRIGRAMS, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                total += np.bincount(np.concatenate([trigrams(t) for t in batch["text"].iloc[start : start + 256]]), minlength=TRIGRAMS)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    plain = texts.select(F.col(text_col).alias("text"))
    counted = plain.mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(TRIGRAMS, 0.1)
    counts[counted["gram"].to_numpy(np.int64)] += counted["n"].to_numpy(np.float64)
    cube = counts.reshape(CODES, CODES, CODES)
    pairs = cube.sum(axis=0)  # how often a letter follows another, whatever stood before
    backoff = pairs / pairs.sum(axis=1, keepdims=True)
    smooth = (cube + 5 * backoff) / (cube.sum(axis=2, keepdims=True) + 5)
    return LetterModel(np.log(smooth).astype(np.float32).ravel())


def restore(noisy: str, model: LetterModel) -> str:
    """The most probable plain text of a disguised word, or of letters set apart by spaces."""
    log_p, codes = model.log_p, letter_codes()
    code = lambda c: int(codes[ord(c)]) if c and ord(c) < 65536 else 0
    # States are the codes of the last two characters; each keeps its best cost and reading.
    states: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}

    def extend(choices: Iterable[tuple[str, float]]) -> None:
        nonlocal states
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, read) in states.items():
            for letters, extra in choices:
                now, x, y = cost + extra, a, b
                for letter in letters:
                    z = code(letter)
                    now -= float(log_p[(x * CODES + y) * CODES + z])
                    x, y = y, z
                if (x, y) not in following or now < following[x, y][0]:
                    following[x, y] = (now, read + letters)
        states = following

    i, n, steps, settled = 0, len(noisy), 0, []
    while i < n:
        steps += 1
        if steps % _SETTLED_EVERY == 0:
            # All readings go on from here, so a long row is read as one and the lattice stays small.
            same = commonprefix([read for _, read in states.values()])
            settled.append(same)
            states = {last: (cost, read[len(same) :]) for last, (cost, read) in states.items()}
        run = i + 1
        while run < n and noisy[run] == noisy[i]:
            run += 1
        if noisy[i] == " ":
            extend([("", 0.0), (" ", GAP_COST)])
        else:
            readings = [(c, CHANGE_COST) for c in LOOKALIKES.get(noisy[i], "")] or [(noisy[i], 0.0)]
            length = run - i
            extend([(c * k, cost + CHANGE_COST * (k != length)) for c, cost in readings for k in ((1,) if length == 1 else (1, 2))])
        i = run
    extend([(" ", 0.0)])
    return ("".join(settled) + min(states.values())[1]).strip()


class Reader:
    """Turns texts into sets of plain words, keeping what it has restored before."""

    def __init__(self, model: LetterModel) -> None:
        self.model = model
        self.known: dict[str, tuple[str, ...]] = {}

    def read(self, token: str) -> tuple[str, ...]:
        """The plain words of a token: one, or more if it is a row of letters set apart by marks."""
        bare = token.strip(_PUNCTUATION)
        if bare.endswith(("$$", "@@")):
            bare = bare.rstrip("$@")  # decoration, not letters
        if bare.isalpha() and not _REPEATED.search(bare):
            return (bare,)
        if _SEPARATED.fullmatch(bare):
            return tuple(restore(" ".join(regex.findall(r"[^.\-_*·]", bare)), self.model).split())
        if _REPEATED.search(bare) or _DISGUISED.fullmatch(bare):
            return (restore(bare, self.model),)
        return (bare,)

    def words(self, text: str | None) -> set[str]:
        lower = (text or "").lower()
        tokens, known = set(lower.split()), self.known
        for token in tokens.difference(known):
            known[token] = self.read(token)
        found = {word for token in tokens for word in known[token]}
        for apart in _APART.findall(lower):
            found.update(restore(apart, self.model).split())
        trim(known, _CACHED_TOKENS)
        return found


def _features(word: str) -> list[str]:
    """The word itself and its beginnings of 4 to 8 letters, marked by a star."""
    return [word, *(word[:k] + "*" for k in range(4, min(len(word), 9)))]


def _levels(counts: Mapping[str, int]) -> list[tuple[str, int]]:
    """Features with the least number of different words that show them: one, two or four."""
    return [(feature, level) for feature, n in counts.items() for level in (1, 2, 4) if n >= level]


class WordList(NamedTuple):
    """Weights of words and word beginnings, by how many words show them; a text's log odds are their sum plus ``bias``."""

    weights: dict[tuple[str, int], float]
    bias: float


def boost(texts: list[set[str]], toxic: np.ndarray, rounds: int = ROUNDS) -> WordList:
    """Confidence-rated boosting over single features: each round adds the one that separates best.

    Texts that the list already explains weigh little, so words that merely occur
    in copies of one toxic text are not picked up.
    """
    signs = np.where(toxic, 1.0, -1.0)
    if not len(texts) or toxic.all() or not toxic.any():
        return WordList({}, math.log((toxic.sum() + 0.5) / (len(texts) - toxic.sum() + 0.5)) - 2.0 * (not toxic.any()))
    shown = lambda words: _levels(Counter(f for word in words for f in _features(word)))
    support = Counter(feature for words, bad in zip(texts, toxic) if bad for feature in shown(words))
    names = sorted(f for f, n in support.items() if n >= 2)
    number = {f: k for k, f in enumerate(names)}
    rows, cols = [], []
    for row, words in enumerate(texts):
        own = [number[f] for f in shown(words) if f in number]
        rows.append(np.full(len(own), row, np.int32))
        cols.append(np.array(own, np.int32))
    row, col = np.concatenate(rows), np.concatenate(cols)
    bias = 0.5 * math.log(toxic.sum() / (~toxic).sum())
    margin, weights, least = np.full(len(texts), bias), {}, 0.5 / len(texts)
    for _ in range(rounds if names else 0):
        share = np.exp(-signs * margin)
        share /= share.sum()
        bad = np.bincount(col, np.where(toxic, share, 0)[row], len(names))
        good = np.bincount(col, np.where(toxic, 0, share)[row], len(names))
        gain = np.sqrt(bad) - np.sqrt(good)  # only signs of toxicity are listed
        best = int(gain.argmax())
        if gain[best] <= math.sqrt(2 * least):
            break
        weight = 0.5 * math.log((bad[best] + least) / (good[best] + least))
        weights[names[best]] = weights.get(names[best], 0.0) + weight
        margin[row[col == best]] += weight
    return WordList({f: 2 * w for f, w in weights.items()}, 2 * bias)


def learn_words(
    texts: DataFrame, labels: DataFrame, letters: LetterModel, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic"
) -> WordList:
    """Fit the word list on up to ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` clean labelled texts, chosen by hash."""
    marked = labels.select(F.col(id_col).alias("id"), (F.col(toxic_col) > 0).alias("toxic")).dropna()
    # Each task keeps only its own first rows.
    first = lambda toxic, most: marked.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(most)
    chosen = first(True, TOXIC_SAMPLE).union(first(False, CLEAN_SAMPLE))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(letters)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [sorted(reader.words(text)) for text in batch["text"]]})

    own = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = own.join(F.broadcast(chosen), "id").select("toxic", "text").mapInPandas(read, "toxic boolean, words array<string>")
    rows = sample.distinct().toPandas()
    rows = rows.iloc[sorted(range(len(rows)), key=lambda k: (rows["toxic"].iloc[k], list(rows["words"].iloc[k])))]
    return boost([set(words) for words in rows["words"]], rows["toxic"].to_numpy(bool))


def score(text: Column, letters: LetterModel, words: WordList) -> Column:
    """The probability, 0 to 1, that a text is toxic."""
    weights, bias = words
    listed = {feature for feature, _ in weights}

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader, hits = Reader(letters), {}

        def log_odds(text: str | None) -> float:
            found: list[str] = []
            for word in reader.words(text):
                own = hits.get(word)
                if own is None:
                    own = hits[word] = tuple(f for f in _features(word) if f in listed)
                if own:
                    found += own
            trim(hits, _CACHED_TOKENS)
            return bias + math.fsum(weights.get(feature, 0.0) for feature in _levels(Counter(found)))

        for batch in batches:
            odds = np.array([log_odds(text) for text in batch], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return probability(text)
