"""Shard placement by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table; the shards take turns claiming their next free slot until the table is
full. All shards then own nearly the same number of slots, and adding or removing
one moves few of the others' slots. A key's slot is its hash modulo the table size.

The table is a broadcast of fixed size, so placing a row is one lookup without a
shuffle, however many rows share a source or a text.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # a prime, over 100 slots for each of up to 650 shards


def slot_owners(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the position in ``shards`` of its owner. ``size`` must be prime.

    The result depends on the shards' names and order only.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one, and no more than the table's slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    at = [zlib.crc32(f"start {name}".encode()) % size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    owners, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while owners[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owners[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owners


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The table as rows ``(slot, shard)``."""
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, size)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        F.col("slot").cast("long").alias("slot"), F.get(names, F.col("owner").cast("int")).alias("shard")
    )


def place(docs: DataFrame, key_col: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """One row per input row: ``row`` (all its columns), ``slot`` and ``shard``.

    Equal keys share a shard; a null key has a slot like any other value.
    """
    slotted = docs.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(key_col), F.lit(size)).alias("slot"))
    table = lookup_table(docs.sparkSession, shards, size)
    return slotted.join(F.broadcast(table), "slot").select("row", "slot", "shard")
