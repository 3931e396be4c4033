"""Every block of questions beside every block of what is searched, for searches that compare all with all."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS = 64  # pairs of blocks that keep a cluster busy


def question_blocks(rows: int, sizes: tuple[int, int], held: int) -> int:
    """How many blocks to cut ``rows`` questions into, if each meets ``held`` others.

    Each further block copies all others once more. So there are only as many as give ``PAIRS``
    pairs, unless one would exceed the second of ``sizes``; none is cut below the first.
    """
    least, most = sizes
    return max(1, math.ceil(rows / most), min(math.ceil(rows / least), math.ceil(PAIRS / held)))


def meet(asked: DataFrame, part: str, parts: int, held: DataFrame, number: str, blocks: int) -> DataFrame:
    """Each row of ``asked`` with each row of ``held``, about one pair per task.

    ``part`` tells the rows of ``asked`` apart, of which there are ``parts``; ``number`` those of ``held``, from 0 to ``blocks - 1``.
    """
    last = F.lit(blocks - 1).cast("long")
    sent = asked.withColumn(number, F.explode(F.sequence(F.lit(0).cast("long"), last)))
    # Spark does not count the copies when it estimates the size of ``sent``, and would broadcast them all.
    return sent.join(held.hint("merge"), number).repartition(parts * blocks, number, part)
