"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product
(binding) of its letters' vectors, each rotated by the letter's place; a text is
the sum (bundle) of its trigrams' vectors; a language is the bundle of its training
texts. The predicted language is the prototype with the largest cosine.

Training only gathers trigram counts per language, which Spark sums; the result
is bounded by the alphabet of :mod:`catalog_analytics.llm.letters`, not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.letters import CODES, TRIGRAMS, trigrams

DIMENSIONS = 1024
UNDETERMINED = "und"


@cache
def _letters() -> list[np.ndarray]:
    """The letters' vectors, rotated for the first, second and third place."""
    plain = np.random.default_rng(20240229).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))
    return [np.roll(plain, 2 - place, axis=1) for place in range(3)]


def _bound(grams: np.ndarray) -> np.ndarray:
    first, second, third = _letters()
    return (first[grams // CODES**2] * second[grams // CODES % CODES] * third[grams % CODES]).astype(np.float32)


class Profiles(NamedTuple):
    languages: list[str]
    prototypes: np.ndarray  # one unit vector per language


def learn(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Prototypes of the non-null languages in ``texts``; null and letterless texts add nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["text"]:
                total = np.zeros(TRIGRAMS, np.int64)
                for text in own:
                    np.add.at(total, trigrams(text), 1)
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "gram": seen, "n": total[seen]})

    labelled = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = labelled.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for k, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        for start in range(0, len(own), 4096):
            part = own[start : start + 4096]
            prototypes[k] += part["n"].to_numpy(np.float64) @ _bound(part["gram"].to_numpy())
        prototypes[k] /= max(np.linalg.norm(prototypes[k]), 1e-12)
    return Profiles(languages, prototypes.astype(np.float32))


def _similarities(texts: pd.Series, prototypes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cosines with the prototypes, and whether the text has a letter."""
    grams = [np.unique(trigrams(text), return_counts=True) for text in texts]
    bundles = np.zeros((len(texts), DIMENSIONS), np.float32)
    if any(len(own) for own, _ in grams):
        known = np.unique(np.concatenate([own for own, _ in grams]))
        bound = _bound(known)
        for k, (own, n) in enumerate(grams):
            if len(own):
                bundles[k] = n.astype(np.float32) @ bound[np.searchsorted(known, own)]
    lengths = np.linalg.norm(bundles, axis=1, keepdims=True)
    return bundles @ prototypes.T / np.maximum(lengths, 1e-12), np.array([len(own) > 0 for own, _ in grams], bool)


def identify(text: Column, profiles: Profiles) -> Column:
    """A struct ``(lang_pred, score)`` per text.

    The score is the cosine, at least 0; null and letterless texts are ``und`` with
    score 0. Ties go to the language that sorts first.
    """
    languages, prototypes = profiles

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for start in range(0, len(batch), 256):
                cosines, lettered = _similarities(batch.iloc[start : start + 256], prototypes)
                if not languages:
                    cosines, lettered = np.zeros((len(lettered), 1)), lettered & False
                best = cosines.argmax(axis=1)
                names = np.where(lettered, np.array([*languages, UNDETERMINED], object)[best], UNDETERMINED)
                score = np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(float)
                parts.append(pd.DataFrame({"lang_pred": names, "score": score}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    return predict(text)
