"""Running maximum along a global order, computed block by block.

"The greatest value among all earlier rows" is a scan over the whole table. A
window ordered over the whole table would run in one task, so the order is cut
into contiguous blocks at approximate quantiles (only the cut points reach the
driver). Each block computes its own running maximum in parallel; the maxima of
whole earlier blocks come from a table with one row per block, which is
broadcast back. The block count follows the shuffle parallelism, not the data.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _block_count(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return max(1, blocks)
    return max(1, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       blocks: int | None = None) -> DataFrame:
    """``df`` with ``out_col``: the greatest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique and non-null. Rows with no earlier row get null.
    """
    n_blocks = _block_count(df, blocks)
    ordered = df.withColumn("_order_d", F.col(order_col).cast("double"))
    cuts: list[float] = []
    if n_blocks > 1:
        probabilities = [i / n_blocks for i in range(1, n_blocks)]
        cuts = ordered.approxQuantile("_order_d", probabilities, 1.0 / (4 * n_blocks))
    if cuts:
        splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_block").transform(ordered)
    else:
        bucketed = ordered.withColumn("_block", F.lit(0.0))

    block_max = bucketed.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: bounded by the block count.
    carried = block_max.select("_block", F.max("_block_max").over(earlier_blocks).alias("_carried"))

    within = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = bucketed.withColumn("_within", F.max(value_col).over(within))
    joined = scanned.join(F.broadcast(carried), "_block", "left")
    return joined.withColumn(out_col, F.greatest("_within", "_carried")).drop(
        "_order_d", "_block", "_within", "_carried"
    )
