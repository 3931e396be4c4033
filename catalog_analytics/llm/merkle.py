"""Merkle manifest of a dataset: one root digest, and for each row the proof that it is part of it.

Rows are the leaves of one tree per group, in a stated order, and the roots of the groups
are the leaves of a last tree. A node is the digest of its one or two children. Trees are
cut into aligned blocks of a few levels, one stored row each, and the roots of a
block level are the leaves of the next, so a tree of any size takes a few passes over
blocks of one size.

A block keeps its digests in van Emde Boas order: the levels are split at half their
height, the upper half comes first and the subtrees below it follow one by one, each laid
out the same way. Nodes on one path thus lie close together at every scale. Building and
proving find a node by its address alone.

Null groups and null keys come first and are leaves like any other. Rows that are equal in
group, order and leaf may stand either way round, which changes no digest. An empty table
has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.session import work_dir

HEIGHT = 10  # levels of edges in a block, so 1,024 leaves
STEPS = "array<struct<digest:string,left:boolean>>"
_PARTITION_BITS = 33  # monotonically_increasing_id counts rows below them
_TOP_TREE = -1


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each column as its length in bytes, a colon and its text, or ``-`` for null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    above = lambda node, step: F.sha2(F.when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"])), 256)
    return F.aggregate(steps, leaf, above)


@cache
def addresses(levels: int) -> np.ndarray:
    """Addresses of the nodes of a full tree, which are numbered from the root, level by level."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    found = np.empty(2**levels - 1, np.int64)
    found[: len(upper)] = upper
    for subtree in range(len(upper) + 1):
        start = len(upper) + subtree * len(lower)
        for depth in range(levels - levels // 2):
            width = 2**depth
            first = (len(upper) + 1 + subtree) * width - 1
            found[first : first + width] = start + lower[width - 1 : 2 * width - 1]
    return found


def _at(height: int, level: int, places: np.ndarray) -> np.ndarray:
    """Addresses in a block of nodes ``level`` steps above the leaves."""
    return addresses(height + 1)[2 ** (height - level) - 1 + places]


def levels_above(n_leaves: int, total: int, height: int) -> int:
    """How many levels a block rises: to its own root if it is the whole tree, else to its top."""
    return height if total > 2**height else (n_leaves - 1).bit_length()


def build_block(leaves: np.ndarray, rise: int, height: int) -> tuple[np.ndarray, bytes]:
    """All digests of a block in their stored order (empty where there is no node), and its root."""
    nodes = np.zeros(2 ** (height + 1) - 1, "S64")
    nodes[_at(height, 0, np.arange(len(leaves)))] = leaves
    width = len(leaves)
    for level in range(rise):
        below = nodes[_at(height, level, np.arange(width))].tobytes()
        width = (width + 1) // 2
        nodes[_at(height, level + 1, np.arange(width))] = [sha256(below[k : k + 128]).hexdigest().encode() for k in range(0, len(below), 128)]
    return nodes, nodes[_at(height, rise, np.zeros(1, np.int64))][0]


def siblings(nodes: np.ndarray, n_leaves: int, rise: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """For each leaf and level, the digest beside its path (empty if alone) and whether that stands on the left."""
    path = np.arange(n_leaves)[:, None] >> np.arange(rise)
    beside = [nodes[_at(height, level, np.minimum(path[:, level] ^ 1, 2 ** (height - level) - 1))] for level in range(rise)]
    found = np.stack(beside, axis=1) if rise else np.empty((n_leaves, 0), "S64")
    return found, path & 1 == 1


def _numbered(rows: DataFrame, order: Sequence[str], number: str, path: str) -> DataFrame:
    """A stored copy of ``rows`` with their place, from 0, in a global order. Only one row per partition meets in one place."""
    rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_id", _PARTITION_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id") - F.shiftleft("_part", _PARTITION_BITS)
    return stored.join(F.broadcast(before), "_part").withColumn(number, place).drop("_part", "_before", "_id")


def _with_nodes(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            leaves = np.array(row.column("entries")[0].values.field("leaf"), "S64")
            nodes, root = build_block(leaves, levels_above(len(leaves), row.column("total")[0].as_py(), height), height)
            yield pa.RecordBatch.from_arrays([*row.columns, pa.array([nodes.tobytes()]), pa.array([root.decode()])], [*row.schema.names, "nodes", "top"])


def _blocks(nodes: DataFrame, path: str, height: int) -> DataFrame:
    """Blocks of one level, stored, from rows ``tree, total, place, leaf, row``."""
    entry = F.struct("place", "leaf", "row")
    grouped = nodes.groupBy("tree", "total", F.shiftright("place", height).alias("block")).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    kind = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in grouped.schema)
    grouped.mapInArrow(partial(_with_nodes, height=height), f"{kind}, nodes binary, top string").write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def _tree(nodes: DataFrame, path: str, height: int) -> list[DataFrame]:
    """The block levels above ``nodes``, lowest first. All trees get as many as the largest one needs."""
    levels, total = [], nodes.agg(F.max("total")).first()[0] or 1
    while True:
        blocks = _blocks(nodes, f"{path}-{len(levels)}", height)
        levels.append(blocks)
        if total <= 2**height:
            return levels
        total = -(-total // 2**height)
        more = F.ceil(F.col("total") / 2**height).cast("long")
        nodes = blocks.select("tree", more.alias("total"), F.col("block").alias("place"), F.col("top").alias("leaf"), F.struct("tree", "block").alias("row"))


def _prove(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            cell = lambda name: batch.column(name)[k]
            entries = cell("entries").values
            n = len(entries)
            nodes = np.frombuffer(cell("nodes").as_buffer(), "S64")
            digests, left = siblings(nodes, n, levels_above(n, cell("total").as_py(), height), height)
            above = cell("above").as_py()
            digests = np.concatenate([digests, np.tile(np.array([s["digest"] for s in above], "S64"), (n, 1))], axis=1)
            left = np.concatenate([left, np.tile(np.array([s["left"] for s in above], bool), (n, 1))], axis=1)
            steps = pa.StructArray.from_arrays([pa.array(digests.ravel()).cast(pa.string()), pa.array(left.ravel())], ["digest", "left"])
            starts = pa.array(np.arange(n + 1) * digests.shape[1], pa.int32())
            same = lambda name: pa.array([cell(name).as_py()] * n, pa.string())
            columns = [entries.field("row"), entries.field("leaf"), same("subroot"), same("root"), pa.ListArray.from_arrays(starts, steps)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "leaf", "subroot", "root", "steps"])


def _proofs(levels: list[DataFrame], above: Callable[[DataFrame], DataFrame], height: int) -> DataFrame:
    """Proofs of the lowest leaves, from the top block of each tree down. ``above`` adds what lies over the top blocks."""
    blocks = above(levels[-1])
    for k in reversed(range(len(levels))):
        row = levels[k].schema["entries"].dataType.elementType["row"].dataType.simpleString()
        proofs = blocks.select("entries", "total", "nodes", "above", "subroot", "root").mapInArrow(
            partial(_prove, height=height), f"row {row}, leaf string, subroot string, root string, steps {STEPS}"
        )
        if k:
            over = proofs.select("row.tree", "row.block", F.col("steps").alias("above"), "subroot", "root")
            blocks = levels[k - 1].join(over, ["tree", "block"])
    return proofs


def manifest(rows: DataFrame, leaf: str, group: str, order: Sequence[str], height: int = HEIGHT) -> DataFrame:
    """One row per input row: ``row`` (its columns), ``leaf``, ``subroot``, ``root`` and the proof ``steps``.

    ``leaf`` names the column with the row's digest. Leaves stand by ``order`` within their
    ``group``, and groups by value. A step gives the digest beside the path, empty where a
    node has none, and its side. A block has ``height`` levels.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "merkle")
    plain = rows.select(F.col(group).alias("group"), *[F.col(name).alias(f"key{k}") for k, name in enumerate(order)], F.col(leaf).alias("leaf"), F.struct("*").alias("row"))
    # Stored first, so that leaves are not computed again when the sort looks for its bounds.
    plain.write.parquet(f"{folder}/leaves")
    sort = ["group", *[f"key{k}" for k in range(len(order))], "leaf"]
    leaves = _numbered(spark.read.parquet(f"{folder}/leaves"), sort, "at", f"{folder}/sorted")
    groups = leaves.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("total"))
    trees = _numbered(groups, ["first"], "tree", f"{folder}/groups").withColumnRenamed("group", "name")
    placed = leaves.join(trees, F.col("group").eqNullSafe(F.col("name")))
    trunk = _tree(placed.select("tree", "total", (F.col("at") - F.col("first")).alias("place"), "leaf", "row"), f"{folder}/blocks", height)

    subroots = trunk[-1].select(F.lit(_TOP_TREE).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("top").alias("leaf"), F.struct("tree").alias("row"))
    crown = _tree(subroots.withColumn("total", F.lit(trees.count())), f"{folder}/subroots", height)
    bare = lambda blocks: blocks.select("*", F.array().cast(STEPS).alias("above"), F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root"))
    over = _proofs(crown, bare, height).select("row.tree", F.col("steps").alias("above"), F.col("leaf").alias("subroot"), "root")
    return _proofs(trunk, lambda blocks: blocks.join(over, "tree"), height)
