"""Approximate nearest neighbours with a robust-pruned directed graph per shard.

Vectors are dealt into shards by hash. Within a shard they join a graph in growing
batches: a greedy search from the centre proposes neighbours, and pruning keeps one
only if no neighbour kept before is clearly closer to it than the vector itself.
That leaves few edges which point in diverse directions, so a beam search from the
centre reaches the surroundings of any query in a few steps. Every query searches
every shard, and the best results of all shards are ranked by their exact cosine.

Equal vectors are one point of a graph, however many there are: copies would fill each
other's edges and cut off all else. A point keeps its smallest ids, as many as a query can
ask for.

Shards and blocks of queries grow with the table until a task's memory bounds them, as
each block meets each shard (:mod:`.meetings`). Vectors that are null, zero, or hold null or non-finite
components take no part. A repeated query row is answered once; of several vectors with
one query id, the smallest asks. An id is listed once for a query, by its nearest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.llm.meetings import meet, question_blocks
from catalog_analytics.session import work_dir

SHARD_SIZES = (4_096, 16_384)  # least and most vectors of a shard
BLOCK_SIZES = (512, 8_192)  # least and most queries sent together
PIECES = 64  # shards that a table is cut into between these sizes
DEGREE = 32
BEAM = 96
RELAXATION = 1.2  # how much closer to a kept neighbour, in distance, a candidate must be to be dropped
STEP_QUERIES = 512  # queries that search a graph at the same time


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in single precision; scaling first keeps extreme values finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` closest points met by each query, nearest first: their places (-1: none) and distances.

    All queries take their steps together: each visits its closest unvisited point and
    adds that point's neighbours to its beam.
    """
    n = len(queries)
    found, distance = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    found[:, 0] = start
    distance[:, 0] = 1 - queries @ points[start]
    visited = np.zeros((n, beam), bool)
    active = np.arange(n)
    while len(active):
        waiting = ~visited[active] & (found[active] >= 0)
        going = waiting.any(axis=1)
        active, waiting = active[going], waiting[going]
        if not len(active):
            break
        at = waiting.argmax(axis=1)  # beams are sorted, so the first is the closest
        visited[active, at] = True
        near = edges[found[active, at]]
        held = found[active]
        fresh = (near >= 0) & ~(near[:, :, None] == held[:, None, :]).any(axis=2)
        far = 1 - np.einsum("qkd,qd->qk", points[near], queries[active])
        far = np.where(fresh, far, np.inf)
        ids = np.concatenate([held, np.where(fresh, near, -1)], axis=1)
        away = np.concatenate([distance[active], far], axis=1)
        seen = np.concatenate([visited[active], np.zeros(near.shape, bool)], axis=1)
        order = np.argsort(away, axis=1, kind="stable")[:, :beam]
        found[active] = np.take_along_axis(ids, order, 1)
        distance[active] = np.take_along_axis(away, order, 1)
        visited[active] = np.take_along_axis(seen, order, 1)
    return found, distance


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each of ``own`` from its row of ``candidates`` (-1: none)."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == own[:, None]] = -1
    near = points[candidates]
    away = np.where(candidates >= 0, 1 - np.einsum("qkd,qd->qk", near, points[own]), np.inf)
    kept = np.full((len(own), degree), -1)
    rows = np.arange(len(own))
    for k in range(degree):
        best = away.argmin(axis=1)
        open_ = np.isfinite(away[rows, best])
        if not open_.any():
            break
        kept[open_, k] = candidates[rows, best][open_]
        between = 1 - np.einsum("qkd,qd->qk", near, near[rows, best])
        # Squared distances of unit vectors are twice these, so the relaxation is squared as well.
        away[(RELAXATION**2 * between <= away) & open_[:, None]] = np.inf
        away[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """Edges (-1: none) and the starting place of a graph over unit vectors."""
    n = len(points)
    start = int((points @ points.mean(axis=0)).argmax())
    edges = np.full((n, degree), -1)
    order = np.random.default_rng(7).permutation(n)
    order = np.r_[start, order[order != start]]
    done = 1
    while done < n:
        batch = order[done : done + min(max(done, 16), 512)]
        met, _ = beam_search(points, edges, start, points[batch], beam)
        # Vectors of one batch do not meet in the graph yet, so they are proposed to each other.
        among = np.argsort(-(points[batch] @ points[batch].T), axis=1)[:, : degree // 2]
        edges[batch] = robust_prune(points, batch, np.concatenate([met, batch[among]], axis=1), degree)
        back: dict[int, list[int]] = {}
        for source, row in zip(batch.tolist(), edges[batch].tolist()):
            for target in row:
                if target >= 0:
                    back.setdefault(target, []).append(source)
        targets = np.array(sorted(back))
        widest = max(map(len, back.values()))
        added = np.full((len(targets), widest), -1)
        for k, target in enumerate(targets.tolist()):
            added[k, : len(back[target])] = back[target]
        both = np.concatenate([edges[targets], added], axis=1)
        for part in range(0, len(targets), 256):
            edges[targets[part : part + 256]] = robust_prune(points, targets[part : part + 256], both[part : part + 256], degree)
        done += len(batch)
    return edges, start


def _pieces(rows: int, sizes: tuple[int, int]) -> int:
    """How many shards hold ``rows`` rows."""
    least, most = sizes
    return max(1, math.ceil(rows / min(max(least, rows // PIECES), most)))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``id, vector`` with finite, non-zero vectors in double precision."""
    plain = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False)))
    return plain.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_sizes: tuple[int, int] = SHARD_SIZES,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``score`` is the cosine in double precision; ties go to the smaller id. A query's own id
    is no result. All vectors must have one length.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "neighbours")
    usable = _usable(vectors, id_col, vector_col)
    # The filter on a rank lets each task keep only its own first ids before the shuffle. One more than k, as a query's own id is no result.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    points = usable.withColumn("place", place).filter(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    shards = _pieces(usable.agg(F.count_distinct(F.xxhash64("vector"))).first()[0], shard_sizes)
    kind = "shard int, start int, ids binary, copies binary, vectors binary, edges binary"

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(shard["vector"].to_list())
        edges, start = build_graph(_unit(own))
        ids, copies = np.concatenate(shard["ids"].to_list()).astype(np.int64), shard["ids"].map(len).to_numpy(np.int64)
        return pd.DataFrame({
            "shard": [shard["shard"].iloc[0]], "start": [start], "ids": [ids.tobytes()], "copies": [copies.tobytes()],
            "vectors": [own.tobytes()], "edges": [edges.astype(np.int32).tobytes()],
        })

    dealt = points.withColumn("shard", F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.lit(shards)).cast("int"))
    dealt.groupBy("shard").applyInPandas(build, kind).write.parquet(f"{folder}/graphs")

    def search(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pairs:
            for row in batch.itertuples():
                ids, copies = np.frombuffer(row.ids, np.int64), np.frombuffer(row.copies, np.int64)
                own = np.frombuffer(row.vectors, np.float64).reshape(len(copies), -1)
                edges = np.frombuffer(row.edges, np.int32).reshape(len(copies), -1).astype(np.int64)
                points = _unit(own)
                for first in range(0, len(row.queries), STEP_QUERIES):
                    asked = np.asarray(row.queries[first : first + STEP_QUERIES], np.int64)
                    wanted = np.stack(row.wanted[first : first + STEP_QUERIES])
                    found, _ = beam_search(points, edges, row.start, _unit(wanted), BEAM)
                    found = found[:, : 4 * k + 1]
                    near = own[found]
                    lengths = np.sqrt((near * near).sum(axis=2)) * np.sqrt((wanted * wanted).sum(axis=1))[:, None]
                    score = np.einsum("qkd,qd->qk", near, wanted) / lengths
                    which = np.nonzero(found >= 0)
                    point = found[which]
                    times, ends = copies[point], np.cumsum(copies)
                    # Each point found gives one row for each of its ids.
                    back = np.repeat(np.cumsum(times), times) - np.arange(times.sum())
                    rows = pd.DataFrame({"query_id": np.repeat(asked[which[0]], times), "vec_id": ids[np.repeat(ends[point], times) - back], "score": np.repeat(score[which], times)})
                    rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                    yield rows.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)

    graphs = spark.read.schema(kind).parquet(f"{folder}/graphs")
    wanted = _usable(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = question_blocks(wanted.count(), BLOCK_SIZES, shards)
    blocked = wanted.groupBy(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("own")
    )
    asked = blocked.select("block", F.col("own.id").alias("queries"), F.col("own.vector").alias("wanted"))
    found = meet(asked, "block", blocks, graphs, "shard", shards).mapInPandas(search, "query_id long, vec_id long, score double")
    best = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
