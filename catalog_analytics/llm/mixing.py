"""Mixing sources to target weights by minimum-cost flow.

Documents may belong to several sources. They are aggregated by membership
pattern (the set of sources they belong to), which leaves one row per pattern.
Token capacity then flows from patterns to source quotas: a pattern's first pass is
free, each further pass costs more than the one before, so repetition is used
only where a quota cannot be met otherwise. Last, whole documents are chosen in
a seeded random order until each pattern has given what the flow takes from it. Where
that is most of a pattern, the documents to leave out are chosen instead, so that the
error is the size of a small document either way.

The flow network has one node per pattern and per source; documents never leave
the executors. Choosing documents needs no sort: each has a seeded place in
``(0, 1]``, a histogram of places finds where the wanted size is reached, and
smaller documents then fill the remaining gap.

Documents of size 0, and all of an empty table, are taken 0 times. Rows with equal
key, sources and size are taken alike. Null is a source like any other.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 4  # selection steps; each leaves under a hundredth of the gap before it, or less than the smallest document
BINS_PER_OCTAVE = 128


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, most: float) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times its source's size.

    What a capped source cannot take is shared again by weight among the others.
    """
    targets, open_, left = {}, {s for s in sizes if sizes[s] > 0}, total
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / weight for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], passes: int) -> list[int]:
    """Minimum-cost flow from patterns to quotas: the words that each pattern gives.

    Pattern ``p`` may serve the sources in ``members[p]`` and give its capacity up to
    ``passes`` times, the k-th repetition at cost k. Successive shortest paths.
    """
    n, start, end = len(capacity), 0, 1 + len(capacity) + len(quotas)
    edges: list[list[int]] = []  # [to, room left, cost]; the edge at index e ^ 1 leads back
    leaving: list[list[int]] = [[] for _ in range(end + 1)]

    def link(a: int, b: int, room: int, cost: int) -> None:
        for at, edge in ((a, [b, room, cost]), (b, [a, 0, -cost])):
            leaving[at].append(len(edges))
            edges.append(edge)

    for p, size in enumerate(capacity):
        for repetition in range(passes):
            link(start, 1 + p, size, repetition)
        for s in members[p]:
            link(1 + p, 1 + n + s, size * passes, 0)
    for s, quota in enumerate(quotas):
        link(1 + n + s, end, quota, 0)
    given = [0] * n
    while True:
        cost, by, queue = {start: 0}, {}, deque([start])
        while queue:
            at = queue.popleft()
            for e in leaving[at]:
                to, room, price = edges[e]
                if room > 0 and (to not in cost or cost[at] + price < cost[to]):
                    cost[to], by[to] = cost[at] + price, e
                    queue.append(to)
        if end not in by:
            return given
        path, at = [], end
        while at != start:
            path.append(by[at])
            at = edges[by[at] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
        given[edges[path[-1]][0] - 1] += amount


class Choice(NamedTuple):
    """How often a pattern's documents are taken: ``passes`` times, and ``change`` (1 or -1) times more if a step chooses them."""

    passes: int
    change: int
    steps: list[tuple[int, int]]  # largest size and last bin of each step


class Mix(NamedTuple):
    """What a mix takes: sizes and targets by source, and how to choose documents by pattern."""

    sizes: dict[str | None, int]
    targets: dict[str | None, float]
    choices: dict[str, Choice]  # by pattern
    seed: int


def _pattern(sources: Column) -> Column:
    return F.to_json(F.sort_array(F.array_distinct(sources)))


def _bin(key: Column, seed: int) -> Column:
    """A seeded place in (0, 1] on a logarithmic scale, so that any share of the documents is finely divided."""
    place = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 1) / float(1 << 52)
    return F.floor(F.log2(place) * BINS_PER_OCTAVE)


def _chosen(key: Column, size: Column, steps: Column, seed: int) -> Column:
    """Whether one of the steps so far chooses the document. ``steps``: array of (most, last)."""
    taken = F.lit(False)
    for k in range(STEPS):
        step = F.get(steps, F.lit(k))
        taken = taken | F.coalesce((size > 0) & (size <= step["most"]) & (_bin(key, seed + k) <= step["last"]), F.lit(False))
    return taken


def _choices(df: DataFrame, choices: Mapping[str, Choice], gaps: Mapping[str, int]) -> DataFrame:
    """The choices and the words still to choose, as a table with one row per pattern."""
    rows = [(pattern, *choice, gaps.get(pattern, 0)) for pattern, choice in choices.items()]
    kind = "pattern string, passes long, change long, steps array<struct<most:long,last:long>>, gap long"
    return F.broadcast(df.sparkSession.createDataFrame(rows, kind))


def plan_mix(
    docs: DataFrame,
    targets: Callable[[dict[str | None, int]], dict[str | None, float]],
    key_col: str = "key",
    sources_col: str = "sources",
    size_col: str = "size",
    passes: int = 2,
    seed: int = 17,
) -> Mix:
    """Plan which documents to take how often.

    ``docs`` is read several times, so it should be a stored table. ``sources_col``
    holds an array, ``size_col`` a whole number; ``targets`` turns the sources' sizes
    (a document counts in each of its sources) into wanted sizes.
    """
    key, size = F.col(key_col), F.col(size_col)
    plain = docs.select(key.alias("key"), size.alias("size"), _pattern(F.col(sources_col)).alias("pattern"), F.col(sources_col).alias("sources"))
    patterns = plain.groupBy("pattern").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")).orderBy("pattern").collect()
    members = [sorted(set(row.sources or []), key=lambda s: (s is None, s or "")) for row in patterns]
    sizes: dict[str | None, int] = {}
    for row, own in zip(patterns, members):
        for source in own:
            sizes[source] = sizes.get(source, 0) + row["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    sizes = {name: sizes[name] for name in names}
    wanted = targets(sizes)
    given = route(
        [row["size"] for row in patterns],
        [[names.index(s) for s in own] for own in members],
        [round(wanted[name]) for name in names],
        passes,
    )
    choices, gaps = {}, {}
    for row, gives in zip(patterns, given):
        full, rest = divmod(gives, max(row["size"], 1))
        most = 2 * rest > row["size"]
        choices[row.pattern] = Choice(full + 1, -1, []) if most else Choice(full, 1, [])
        gaps[row.pattern] = row["size"] - rest if most else rest
    for k in range(STEPS):
        # One histogram per step; what meets here is one row per pattern.
        rest = plain.join(_choices(docs, choices, gaps), "pattern").filter((F.col("size") > 0) & (F.col("size") <= F.col("gap")))
        free = rest.filter(~_chosen(F.col("key"), F.col("size"), F.col("steps"), seed))
        bins = free.groupBy("pattern", "gap", _bin(F.col("key"), seed + k).alias("bin")).agg(F.sum("size").alias("words"))
        running = bins.withColumn("sum", F.sum("words").over(Window.partitionBy("pattern").orderBy("bin")))
        fits = running.filter(F.col("sum") <= F.col("gap")).groupBy("pattern").agg(F.max("bin").alias("last"), F.max("sum").alias("sum"))
        found = {row.pattern: row for row in fits.collect()}
        for pattern, choice in choices.items():
            row = found.get(pattern)
            choice.steps.append((gaps[pattern], row["last"]) if row else (0, 0))
            gaps[pattern] -= row["sum"] if row else 0
    return Mix(sizes, wanted, choices, seed)


def take(docs: DataFrame, mix: Mix, key_col: str = "key", sources_col: str = "sources", size_col: str = "size") -> DataFrame:
    """One row per input row: ``row`` (all its columns) and ``copies``, how often the mix takes it."""
    held = docs.select(
        F.struct("*").alias("row"), F.col(key_col).alias("key"), F.col(size_col).alias("size"), _pattern(F.col(sources_col)).alias("pattern")
    )
    joined = held.join(_choices(docs, mix.choices, {}), "pattern", "left")
    chosen = _chosen(F.col("key"), F.col("size"), F.col("steps"), mix.seed).cast("long")
    copies = F.when(F.col("size") > 0, F.col("passes") + F.col("change") * chosen).otherwise(0)
    return joined.select("row", F.coalesce(copies, F.lit(0)).alias("copies"))
