"""Exact similarity join of texts on the Jaccard similarity of their word n-grams.

**Filter.** The universe of n-grams is cut into segments by hash. Two sets that are
similar enough differ in at most ``d`` n-grams, so of ``d + 1 + spare`` segments at
least ``1 + spare`` are equal. How many segments there are depends on the size
band, as ``d`` grows with the sets. Each set indexes only its ``d + 1`` cheapest
segments: all sets rank segments alike, the fullest first, so of the equal segments
one is indexed by both, while empty ones and those of a stray common phrase are left
out. Short sets have few n-grams to a segment; for them whole segments with
their one-deletion neighbourhoods are cheaper, each of which allows for two differences.

**Copies.** Texts with equal sets are one row in all of this, however many there are.

**Links.** In each group of sets with an equal segment, all are first compared with the
group's first set. Sets that this connects need no further comparison with each
other, which settles groups of near copies in linear work; only pairs that are still
unconnected are compared after that: one by one in small groups, block against block
in large ones. A short sketch of each set bounds the difference of a pair from below
and rules most of them out. Every link is exact, on 64-bit hashes of the n-grams.

Texts without words have an empty set and no links. Fewer than ``n`` words are one
n-gram. Rows that repeat are members like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.session import work_dir

DELETION_SIZE = 24  # largest set whose segments are indexed with their one-deletion neighbourhoods
SMALL_GROUP = 64  # largest group whose unconnected pairs are listed
BLOCK = 1024  # sets of a larger group that are compared at once with as many others
SKETCH_BITS = 1024  # smallest sketch; longer sets have longer ones
FILTER_BITS = 1 << 24
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    base = 0x5851F42D4C957F2D
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)]) for b in (base, pow(base, -1, 1 << 64)))


def ngrams(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams; A to Z count as a to z."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    power, inverse = _powers(1 << max(12, len(data).bit_length()))
    total = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * power[: len(data)])]
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    n = min(n, len(words))
    starts, ends = starts[: len(words) - n + 1], ends[n - 1 :]
    # A hash of the characters between start and end, wherever they stand in the text.
    return np.unique(_mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _PRIME))


def set_id(grams: np.ndarray) -> int:
    """One number for a whole set, as a signed 64-bit value."""
    return int(_mix(np.array([_mix(grams + _PRIME).sum() + np.uint64(len(grams))]))[0].astype(np.int64))


class Threshold(NamedTuple):
    """Two sets link if ``parts * shared >= least * united``, for example 100 and 85."""

    least: int
    parts: int

    def tops(self, size: int) -> list[int]:
        """Largest set sizes of the bands, so that a set's larger partners are in its own band or the next."""
        tops = [1]
        while len(tops) < 2 or tops[-2] < size:
            tops.append(max(tops[-1] + 1, tops[-1] * self.parts // self.least))
        return tops

    def differences(self, top: int) -> int:
        """Most n-grams that may be in only one of two linked sets of at most ``top``."""
        return (self.parts - self.least) * 2 * top // (self.parts + self.least)


def signatures(grams: np.ndarray, threshold: Threshold) -> np.ndarray:
    """What a set is indexed by: linked sets of different n-grams share at least one value."""
    tops = threshold.tops(len(grams))
    band = int(np.searchsorted(tops, len(grams)))
    found = []
    for key in (band, band + 1):  # with partners of its own band or smaller, and with larger ones
        top = tops[key] if key < len(tops) else max(tops[-1] + 1, tops[-1] * threshold.parts // threshold.least)
        allowed = threshold.differences(top)
        if not allowed:
            continue  # only equal sets link
        short = top <= DELETION_SIZE
        segments = (allowed + 2) // 2 if short else allowed + 2 + allowed // 4
        spread = _mix(grams + np.uint64(key * int(_PRIME) % (1 << 64)))
        segment = (spread % np.uint64(segments)).astype(np.int64)
        sums, sizes = np.zeros(segments, np.uint64), np.bincount(segment, minlength=segments)
        np.add.at(sums, segment, spread)
        names = (np.arange(segments, dtype=np.uint64) + np.uint64(key << 32)) * _PRIME
        if short:
            found += [_mix(sums + names), _mix(sums[segment] - spread + names[segment])]
        else:
            # Ranked by size, then by value: the same order for every set.
            rank = _mix(sums + names) >> np.uint64(8) | (255 - np.minimum(sizes, 255)).astype(np.uint64) << np.uint64(56)
            found.append(np.partition(rank, allowed)[: allowed + 1])
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.empty(0, np.int64)


def sketch_bits(size: int) -> int:
    """About one bit for each n-gram, as a power of two: enough to tell apart sets of any size."""
    return max(SKETCH_BITS, 1 << (size - 1).bit_length())


def sketch(grams: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` buckets whether it holds an odd number of n-grams.

    Two sets differ in at least as many n-grams as their sketches do in bits. A sketch
    whose halves are combined by exclusive or is the set's sketch of half the length.
    """
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _linked(a: np.ndarray, b: np.ndarray, threshold: Threshold) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return threshold.parts * shared >= threshold.least * (len(a) + len(b) - shared)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class _Store:
    """Tables that cut a job's lineage, in a new folder that all executors share."""

    def __init__(self, docs: DataFrame) -> None:
        self.spark = docs.sparkSession
        self.folder = work_dir(self.spark, "overlap")
        self.count = 0

    def __call__(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def connected(edges: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected components of ``edges (a, b)``: rows ``(vertex, component)``, the smallest vertex naming it.

    Each round takes the smallest label among the neighbours and then follows that
    label's own, so labels travel along a chain in about log(length) rounds.
    """
    both = store(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = store(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("vertex"), F.least("a", "b").alias("component")))
    while True:
        reached = both.join(labels, both.b == labels.vertex).groupBy("a").agg(F.min("component").alias("reached"))
        own = labels.join(reached, labels.vertex == reached.a).select("vertex", "component", F.least("component", "reached").alias("low"))
        further = labels.select(F.col("vertex").alias("low"), F.col("component").alias("lower"))
        moved = store(own.join(further, "low").select("vertex", F.least("low", "lower").alias("component"), (F.least("low", "lower") < F.col("component")).alias("moved")))
        labels = moved.select("vertex", "component")
        if moved.filter("moved").isEmpty():
            return labels


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: Threshold = Threshold(80, 100)
) -> DataFrame:
    """One row per input row: ``id_col, n_shingles, component_id``.

    ``n_shingles`` is the size of the text's set of word n-grams; ``component_id`` the
    smallest id among the texts that a chain of links reaches, itself included.
    """
    return _grouped(docs, id_col, text_col, n, threshold).drop("set").withColumnRenamed("id", id_col)


def _grouped(docs: DataFrame, id_col: str, text_col: str, n: int, threshold: Threshold) -> DataFrame:
    """One row per input row: ``id, set, n_shingles, component_id``; ``set`` tells apart texts that share an id."""
    store = _Store(docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sets = [(len(grams), set_id(grams) if len(grams) else None) for grams in (ngrams(text, n) for text in part["text"].to_pylist())]
            sizes, ids = pa.array([size for size, _ in sets], pa.int64()), pa.array([own for _, own in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([part["id"], sizes, ids], ["id", "n", "set"])

    described = texts.select("id").schema.add("n", "long").add("set", "long")
    members = store(texts.mapInArrow(describe, described))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are indexed once
        for part in _parts(batches):
            values, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in part["text"].to_pylist():
                grams = ngrams(text, n)
                own = set_id(grams) if len(grams) else None
                if own is not None and own not in seen:
                    seen.add(own)
                    values.append(signatures(grams, threshold))
                    owners.append(np.full(len(values[-1]), own, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values)), pa.array(np.concatenate(owners))], ["signature", "set"])

    # Computed twice: written, the entries would take about as much room as the texts.
    groups = store(_groups(texts.select("text").mapInArrow(index, "signature long, set long"), store))

    sets = store(_candidate_sets(texts, members, groups, n, store))
    first_pairs = groups.filter("hub != set").select(F.col("hub").alias("a"), F.col("set").alias("b")).distinct()
    links = store(_verify(first_pairs, sets, threshold, store))
    labels = connected(links, store)
    open_groups = store(_unconnected(groups, labels))
    size = F.col("size")
    small, large = open_groups.filter(size <= SMALL_GROUP), open_groups.filter(size > SMALL_GROUP)
    other = small.select("signature", F.col("set").alias("b"), F.col("component").alias("other"))
    pairs = small.withColumnRenamed("set", "a").join(other, "signature").filter((F.col("a") < F.col("b")) & (F.col("component") != F.col("other")))
    later = _verify(pairs.select("a", "b").distinct(), sets, threshold, store).union(_compare_blocks(large, sets, threshold, store))
    labels = connected(store(links.union(later)), store)
    return _name_components(members, labels)


def _groups(entries: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``entries (signature, set)`` whose signature belongs to several sets, and ``hub``, the first of these.

    Hubs are aggregated before the shuffle, and a join can split the entries of one
    signature, so however many sets share it, no task has to hold them all.
    """
    spans = entries.groupBy("signature").agg(F.min("set").alias("hub"), F.max("set").alias("last"))
    hubs = store(spans.filter("hub < last").select("signature", "hub"))
    shared = _mark(entries, "signature", hubs.select("signature"), store).filter("listed").select("row.*")
    return shared.join(hubs, "signature").select("signature", "set", "hub").distinct()


def keep_first(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: Threshold = Threshold(80, 100)
) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that with the smallest id.

    Of rows that repeat an id and its text one stays. Rows of one id with unlike texts are
    judged each by its own text. Rows without an id stay.
    """
    store = _Store(docs)
    found = store(_grouped(docs, id_col, text_col, n, threshold))
    later = found.filter("id != component_id").select("id", "set").distinct()
    dropped = later.select(F.col("id").alias(id_col)).distinct()
    repeated = found.filter("id is not null").groupBy("id").count().filter("count > 1").select(F.col("id").alias(id_col))
    # Only rows in doubt are joined; the others, most of the table, stay where they are.
    marked = _mark(docs, id_col, dropped.union(repeated), store)
    doubtful = marked.filter("listed").select("row.*")
    checked = doubtful.join(dropped, id_col, "left_anti").select(docs.columns)
    if not repeated.isEmpty():

        @F.pandas_udf("long")
        def set_of(texts: pd.Series) -> pd.Series:
            sets = (ngrams(text, n) for text in texts)
            return pd.Series([set_id(grams) if len(grams) else None for grams in sets], dtype="Int64")

        once = checked.join(repeated, id_col, "left_anti").select(docs.columns)
        several = doubtful.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col]).select(docs.columns)
        judged = several.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), set_of(text_col).alias("set"))
        checked = once.union(judged.join(later, ["id", "set"], "left_anti").select("row.*"))
    return marked.filter("not listed").select("row.*").union(checked)


def _mark(table: DataFrame, key: str, ids: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``table`` as ``row``, and ``listed``: whether ``key`` is in the one-column table ``ids``.

    ``listed`` is true for all such rows and, seldom, for others, so those rows must still
    be joined. It comes from a broadcast bitmap of ``FILTER_BITS`` bits at any size of
    ``ids``, which spares a shuffle of the whole table.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    at = place(ids.columns[0])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    words = store(ids.select(F.floor(at / 64).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")))
    placed = table.select(F.struct("*").alias("row"), place(key).alias("place"))
    joined = placed.join(F.broadcast(words), F.floor(placed.place / 64) == words.word, "left")
    return joined.select("row", (F.coalesce(F.getbit("bits", (F.col("place") % 64).cast("int")), F.lit(0)) == 1).alias("listed"))


def _candidate_sets(texts: DataFrame, members: DataFrame, groups: DataFrame, n: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The n-grams of the sets in ``groups``: ``set, sketch, grams``, from one text each.

    Texts are not shuffled. A few sets more than needed may come along, which then join
    with nothing.
    """
    first = members.filter("set is not null").groupBy("set").agg(F.min("id").alias("id"))
    needed = first.join(groups.select("set").distinct(), "set", "left_semi")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            own = [grams for text in part["text"].to_pylist() if len(grams := ngrams(text, n))]
            ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
            columns = [
                pa.array([set_id(grams) for grams in own], pa.int64()),
                pa.array([sketch(grams, sketch_bits(len(grams))) for grams in own], pa.list_(pa.int64())),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *own]).view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["set", "sketch", "grams"])

    wanted = _mark(texts, "id", needed.select("id"), store).filter("listed").select("row.text")
    return wanted.mapInArrow(describe, "set long, sketch array<long>, grams array<long>")


def _differences(threshold: Threshold, united: Column | np.ndarray) -> Column | np.ndarray:
    """Most n-grams in which two linked sets may differ, given the sum of their sizes."""
    return (threshold.parts - threshold.least) * united / (threshold.parts + threshold.least)


def _apart(one: str, two: str) -> Column:
    """In how many bits two sketches differ, at the length of the shorter one; one may be twice as long."""

    def cut(own: str, other: str) -> Column:
        half = F.size(other)
        folded = F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(own) == 2 * half, folded).otherwise(F.col(own))

    differ = F.zip_with(cut(one, two), cut(two, one), lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0)))
    return F.aggregate(differ, F.lit(0), lambda total, bits: total + bits)


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Threshold, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The linked ones of ``pairs (a, b)``. Sketches rule most others out before any n-grams move."""
    short = sets.select("set", "sketch", F.size("grams").alias("size"))
    one = short.select(F.col("set").alias("a"), F.col("sketch").alias("sketch_a"), F.col("size").alias("size_a"))
    two = short.select(F.col("set").alias("b"), F.col("sketch").alias("sketch_b"), F.col("size").alias("size_b"))
    alike = threshold.parts * F.least("size_a", "size_b") >= threshold.least * F.greatest("size_a", "size_b")
    close = alike & (_apart("sketch_a", "sketch_b") <= _differences(threshold, F.col("size_a") + F.col("size_b")))
    likely = store(pairs.join(one, "a").join(two, "b").filter(close).select("a", "b"))

    grams = _mark(sets.select("set", "grams"), "set", likely.select("a").union(likely.select("b")), store).filter("listed").select("row.*")
    full = likely.join(grams.select(F.col("set").alias("a"), F.col("grams").alias("grams_a")), "a")
    full = full.join(grams.select(F.col("set").alias("b"), F.col("grams").alias("grams_b")), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return full.filter(threshold.parts * shared >= threshold.least * (F.size("grams_a") + F.size("grams_b") - shared)).select("a", "b")


def _unconnected(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the groups that still span several components: ``signature, set, component, size``."""
    own = groups.join(labels, groups.set == labels.vertex, "left")
    own = own.select("signature", "set", F.coalesce("component", "set").alias("component"))
    spans = own.groupBy("signature").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    return own.join(spans.filter("low < high").select("signature", "size"), "signature")


def _compare_blocks(members: DataFrame, sets: DataFrame, threshold: Threshold, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``(a, b)`` that connect the components within large groups.

    A group is dealt into blocks by hash and each pair of blocks is one task's work, so
    no task holds more than about two blocks.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("set"), blocks).cast("int")
    dealt = members.select("signature", "set", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    paired = dealt.select("signature", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set", "component")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set")
        ids, component = group["set"].to_numpy(np.int64), group["component"].to_numpy(np.int64).copy()
        grams = [np.asarray(own, np.int64).view(np.uint64) for own in group["grams"]]
        sizes = np.array([len(own) for own in grams])
        sketches = np.stack([sketch(own, SKETCH_BITS) for own in grams]).view(np.uint64)  # signed values would count as absolute
        found = []
        for k in range(len(ids)):
            apart = np.bitwise_count(sketches[k + 1 :] ^ sketches[k]).sum(axis=1)
            close = (component[k + 1 :] != component[k]) & (apart <= _differences(threshold, sizes[k + 1 :] + sizes[k]))
            for other in k + 1 + np.flatnonzero(close):
                if component[other] != component[k] and _linked(grams[k], grams[other], threshold):
                    found.append((ids[k], ids[other]))
                    component[component == component[other]] = component[k]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    grams = _mark(sets.select("set", "grams"), "set", members.select("set"), store).filter("listed").select("row.*")
    return paired.join(grams, "set").groupBy("signature", "i", "j").applyInPandas(compare, "a long, b long")


def _name_components(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, set, n_shingles, component_id`` of all members."""
    first = members.filter("set is not null").groupBy("set").agg(F.min("id").alias("first"))
    labelled = first.join(labels, first.set == labels.vertex, "left").select("set", "first", F.coalesce("component", "set").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(least, "component").select("set", "component_id")
    return members.join(named, "set", "left").select("id", "set", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
