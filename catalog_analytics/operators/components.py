"""Connected components of a graph that no single task could hold.

Every link points from a node to a smaller one. A round lets each link jump to
the smallest node known behind its target, then gathers all targets of a node
under the smallest of them. Both are a minimum per node and a join, and the
links of a component turn into a star around its smallest node within a number of
rounds that grows with the logarithm of the longest chain. The minima are stored
before they are joined, so that adaptive execution can split a node with very
many links, and every round starts from stored links, whatever executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.session import ensure_checkpoint_dir


def _smallest_target(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("target").alias("smallest")).checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component, which names it.

    ``links`` has two columns of the type long: pairs of linked nodes in any order.
    Repeated links, links of a node to itself and links with a null change nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(name) for name in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("target")).distinct().checkpoint()
    while True:
        smallest = _smallest_target(links)
        behind = smallest.select(F.col("node").alias("target"), F.col("smallest").alias("behind"))
        jumped = links.join(behind, "target", "left").select("node", F.coalesce("behind", "target").alias("target"), F.col("behind").isNotNull().alias("moved"))
        jumped = jumped.checkpoint()
        links_left, moved = jumped.agg(F.count(F.lit(1)), F.max("moved")).first()
        if not moved and links_left == smallest.count():
            return smallest.select("node", F.col("smallest").alias("component"))
        gathered = jumped.join(_smallest_target(jumped), "node").select(
            F.explode(F.array(F.struct("node", F.col("smallest").alias("target")), F.struct(F.col("target").alias("node"), F.col("smallest").alias("target")))).alias("link")
        )
        links = gathered.select("link.*").where("node != target").distinct().checkpoint()
