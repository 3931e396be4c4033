"""Hard negatives for contrastive training, by exact integer scores.

Vectors are turned into integers, and a vector's score is its inner product with an anchor.
An anchor's positives are its best vectors of the same label. The negatives of each
positive are the best vectors of other labels whose score lies in a window below that of
the positive: close enough to teach something, far enough not to be mislabelled positives.

Inner products are exact although they run in single precision: matrices are multiplied
modulo a few small primes, where no sum reaches 2**24, and the signed score follows from its
remainders. Larger components take more primes.

Anchors and vectors are dealt into blocks, and each block of anchors meets each block of
vectors once for the positives and once for the negatives (:mod:`.meetings`). A block hands on only
its best rows per anchor and positive.

Rows with a null id, label or vector, or with a null or non-finite component, take no part,
nor do vectors so large that a score may exceed 64 bits. Repeated rows count once. Shorter
vectors are filled up with zeros.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.llm.meetings import meet, question_blocks
from catalog_analytics.session import work_dir

SCALE = 256
BLOCK = 8_192  # vectors
ANCHORS = (1_024, 16_384)  # least and most anchors sent together
TILE = 128  # anchors scored at a time
WINDOW = (30, 90)  # percent of the positive's score

#: The nine largest primes below 256: their product exceeds four times any 64-bit score.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)


def _remainder(x: np.ndarray, prime: int) -> np.ndarray:
    """``x`` modulo ``prime``, as the remainder nearest to zero."""
    return x - prime * np.rint(x / prime)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of integer matrices, exact if the results fit into 64 bits."""
    widths = [np.abs(m).max(axis=0, initial=0).tolist() for m in (left, right)]
    largest, primes, reach = sum(a * b for a, b in zip(*widths)), [], 1
    while reach <= 4 * largest:
        primes.append(PRIMES[len(primes)])
        reach *= primes[-1]
    result, digits, weight = np.zeros((len(left), len(right)), np.int64), [], 1
    for k, prime in enumerate(primes):
        a, b = (_remainder(m.astype(np.float64), prime).astype(np.float32) for m in (left, right))
        step = 2**24 // (prime // 2 + 1) ** 2  # so many products stay exact
        digit = np.zeros(result.shape, np.float32)
        for start in range(0, left.shape[1], step):
            digit = _remainder(digit + _remainder(a[:, start : start + step] @ b[:, start : start + step].T, prime), prime)
        # Mixed radix: take away what the digits found before account for, then divide by their primes.
        for earlier, lower in zip(primes[:k], digits):
            digit = _remainder((digit - lower) * pow(earlier, -1, prime), prime)
        digits.append(digit)
        result += digit.astype(np.int64) * np.array(weight % 2**64, np.uint64).astype(np.int64)
        weight *= prime
    return result


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` greatest allowed scores of each row; ties go to smaller columns."""
    lowest = np.iinfo(np.int64).min
    held = np.where(allowed, scores, lowest)
    if k < held.shape[1]:
        edge = np.partition(held, held.shape[1] - k, axis=1)[:, -k]
        allowed = allowed & (held >= edge[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -held[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    filled = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(filled, vectors):
        row[: len(vector)] = vector
    return filled


def _meetings(pairs: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """For each tile of anchors in each block pair: the anchors, the vectors by ascending id, and their scores."""
    for batch in pairs:
        for own, others in zip(batch["anchors"], batch["vectors"]):
            others = pd.DataFrame(list(others)).sort_values("id", ignore_index=True)
            own = pd.DataFrame(list(own))
            width = max(map(len, [*own["vector"], *others["vector"]]))
            right = _matrix(others["vector"].to_list(), width)
            for start in range(0, len(own), TILE):
                tile = own.iloc[start : start + TILE]
                yield tile, others, exact_products(_matrix(tile["vector"].to_list(), width), right)


def _packed(rows: DataFrame, blocks: int, number: str, name: str) -> DataFrame:
    """Rows dealt by hash into ``blocks`` blocks: their ``number`` and the array ``name``."""
    place = F.pmod(F.xxhash64("id", "label"), F.lit(blocks)).alias(number)
    return rows.groupBy(place).agg(F.collect_list(F.struct(*rows.columns)).alias(name))


def _ranked(rows: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    return rows.withColumn("rank", place).filter(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = WINDOW,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The first ``negatives`` of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` says which rows of ``vectors`` are anchors; all rows are candidates. A negative's
    score is within ``window``, in percent of the positive's. Greater scores come first, then
    smaller ids. Labels are integers.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "hard-negatives")
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.when(~F.isnan(x) & (F.abs(x) < math.inf), F.floor(x * SCALE)))
    plain = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")
    )
    # Any two such vectors have a score below 2**63.
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    plain.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (squares < 2.0**62)).distinct().write.parquet(f"{folder}/vectors")
    usable = spark.read.parquet(f"{folder}/vectors")
    blocks = max(1, math.ceil(usable.count() / BLOCK))
    _packed(usable.select("id", "label", "vector"), blocks, "block", "vectors").write.parquet(f"{folder}/blocks")

    def met(rows: DataFrame) -> DataFrame:
        """Each block of anchors beside each block of vectors."""
        parts = question_blocks(rows.count(), ANCHORS, blocks)
        held = spark.read.parquet(f"{folder}/blocks")
        return meet(_packed(rows, parts, "part", "anchors"), "part", parts, held, "block", blocks).select("anchors", "vectors")

    def find_positives(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, others, scores in _meetings(pairs):
            ids = others["id"].to_numpy()
            same = own["label"].to_numpy()[:, None] == others["label"].to_numpy()
            row, column = best(scores, same & (own["id"].to_numpy()[:, None] != ids), positives)
            yield pd.DataFrame({"anchor_id": own["id"].to_numpy()[row], "positive_id": ids[column], "positive_score": scores[row, column]})

    low, high = window

    def find_negatives(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, others, scores in _meetings(pairs):
            ids = others["id"].to_numpy()
            different = own["label"].to_numpy()[:, None] != others["label"].to_numpy()
            for k in range(positives):
                wanted = [p[k] if k < len(p) else None for p in own["positives"]]
                # Python's integers hold a hundredfold 64-bit score.
                bounds = np.array([(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) if p else (1, 0) for p in wanted])
                row, column = best(scores, different & (scores >= bounds[:, :1]) & (scores <= bounds[:, 1:]), negatives)
                took = [wanted[r] for r in row]
                yield pd.DataFrame({
                    "anchor_id": own["id"].to_numpy()[row], "positive_id": [p["positive_id"] for p in took],
                    "positive_score": [p["positive_score"] for p in took], "negative_id": ids[column], "negative_score": scores[row, column],
                })

    chosen = usable.filter("anchor").drop("anchor")
    scored = "anchor_id long, positive_id long, positive_score long"
    pairs = _ranked(met(chosen).mapInPandas(find_positives, scored), ["anchor_id"], "positive_score", "positive_id", positives)
    grouped = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    grouped.write.parquet(f"{folder}/positives")
    ready = chosen.join(spark.read.parquet(f"{folder}/positives"), F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = met(ready).mapInPandas(find_negatives, f"{scored}, negative_id long, negative_score long")
    ranked = _ranked(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
