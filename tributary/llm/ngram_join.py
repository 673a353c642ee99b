"""Exact similarity join of documents by the Jaccard similarity of word shingles.

One minus the similarity is a metric, so pivots can divide the documents into
regions.  Nearly all documents of a large corpus share nothing with any other,
which leaves them at distance 1 from every document taken as a pivot.  So the
first pivots are single shingles.  A document lies near those it holds, and it
enters the regions of just enough of its rarest ones that it must meet every
document within reach.

In a region, the document whose rare shingles come first is the next pivot.
Most copies are near it and so belong to one group.  Where a region still
spans several groups, documents outside its main group are its next pivots,
and so on until no pair is left.  Two bounds spare most comparisons: the
triangle inequality over the distances to the first pivot, and the number of
shingles that two documents can share from the region's shingle on.  A third
one spares reading the sets of most pairs: each document has a sketch of about
as many bits as shingles, and two sets differ in at least as many shingles as
their sketches do in bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import connected
from tributary.llm.hashing import mix, shingles, signed, word_hashes
from tributary.llm.tables import in_slices, map_arrow, map_texts, read_table, saved

WORDS = 5
PERCENT = 80
# Shingles are counted in so many bins; the counts only set their order.
COUNT_BITS = 20
# New pivots per region and round.
FEW = 64


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles, in ascending order."""
    found, rows = shingles(*word_hashes(column), width)
    for start, end in zip(rows[:-1], rows[1:], strict=True):
        yield np.unique(found[start:end])


def set_key(own: np.ndarray) -> int:
    """One number for a set of shingles; equal sets have equal keys."""
    return int(signed(mix(mix(own).sum(keepdims=True) + np.uint64(len(own))))[0])


def parity_sketch(own: np.ndarray) -> np.ndarray:
    """For each remainder of the shingles, one bit: whether it occurs an odd number of times."""
    bits = 1 << max(len(own) - 1, 63).bit_length()
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches don't rule out that they are similar.

    ``sketches`` has ``node``, ``size`` and ``sketch``.  No similar pair is lost.
    """

    def as_short_as(x: Column, y: Column) -> Column:
        half = (F.size(x) / 2).cast("int")
        folded = F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda low, high: low.bitwiseXOR(high))
        return F.when(F.size(x) > F.size(y), folded).otherwise(x)

    a, b = (sketches.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("sketch").alias(f"{x}_sketch")) for x in "ab")
    total = F.col("a_size") + F.col("b_size")
    near = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    both = pairs.join(a, "a").join(b, "b").where(near)
    differing = F.zip_with(as_short_as(F.col("a_sketch"), F.col("b_sketch")), as_short_as(F.col("b_sketch"), F.col("a_sketch")), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    least = F.aggregate(differing, F.lit(0), lambda sum_, x: sum_ + x)
    return both.where((100 + percent) * least <= (100 - percent) * total).select("a", "b")


def bin_of(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def count_bins(frame: DataFrame, find: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How often ``find`` names each of 2**20 bins, over all rows of ``frame``."""
    part = 1 << 12

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for piece in in_slices(batches, 0):
            total += np.bincount(find(piece), minlength=len(total))
        values = [total[i : i + part].tobytes() for i in range(0, len(total), part)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part INT, counts BINARY"
    out = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    # The sums have a fixed size of 8 MB.
    for i, counts in map_arrow(map_arrow(frame, count, schema).repartition("part"), add, schema).collect():
        out[i * part : (i + 1) * part] = np.frombuffer(counts, dtype=np.int64)
    return out


def reachable(size_a: Column, place_a: Column, size_b: Column, place_b: Column, percent: int) -> Column:
    """Whether two sets that meet in a shingle at these places can be similar.

    Places count each set's shingles from the rarest, from 0.  If this is the
    first shingle that they share, no more than those from there on are shared.
    """
    return (100 + percent) * F.least(size_a - place_a, size_b - place_b) >= percent * (size_a + size_b)


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with ``shared`` and ``either``: the sizes of the
    intersection and the union of their sets."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    found = pairs.join(a, "a").join(b, "b").select("a", "b", shared.alias("shared"), (F.size("a_set") + F.size("b_set")).alias("both"))
    return found.select("a", "b", "shared", (F.col("both") - F.col("shared")).alias("either"))


def crowded(entries: DataFrame) -> DataFrame:
    """The entries of regions with several documents, each with its region's pivot.

    ``entries`` has ``region``, ``node``, ``place`` and ``size``; the pivot's
    own entry is left out.
    """
    order = Window.partitionBy("region").orderBy("place", "size", "node")
    return entries.withColumn("center", F.first(F.struct("node", "place", "size")).over(order)).where("node != center.node")


def join_regions(members: DataFrame, measure: Callable[[DataFrame], DataFrame], percent: int, few: int = FEW) -> DataFrame:
    """The group of every document that has similar ones: ``node`` and ``component``.

    ``members`` comes from ``crowded``; ``measure`` adds ``shared`` and
    ``either`` to pairs, as ``distances`` does.  Pairs that other links
    already connect aren't measured.
    """
    near = members.where(reachable(F.col("size"), F.col("place"), F.col("center.size"), F.col("center.place"), percent))
    measured = saved(measure(near.select(F.col("center.node").alias("a"), F.col("node").alias("b")).distinct()), "distances")
    close = 100 * F.col("shared") >= percent * F.col("either")
    links = measured.where(close).select("a", "b")

    apart = measured.select("a", "b", (1 - F.col("shared") / F.col("either")).alias("apart"))
    outer = members.join(apart, (F.col("center.node") == F.col("a")) & (F.col("node") == F.col("b")), "left")
    left = outer.select("region", "node", "place", "size", "apart").union(members.select("region", "center.*", F.lit(0.0)).distinct())
    groups = connected(links)
    while True:
        # Only documents that can still reach one of the least size matter.
        least = left.groupBy("region").agg(F.min("size").alias("least"))
        least_partner = F.greatest("least", F.ceil(F.col("size") * percent / 100))
        alive = left.join(least, "region").where(reachable(F.col("size"), F.col("place"), least_partner, F.lit(0), percent)).drop("least")
        named = alive.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        parts = named.groupBy("region", "component").count().groupBy("region").agg(F.count("*").alias("parts"), F.max_by("component", "count").alias("main"))
        left = saved(named.join(parts.where("parts > 1"), "region"), "regions")
        if left.isEmpty():
            return groups
        # The next pivots: a few documents outside each region's main group.
        order = Window.partitionBy("region").orderBy(F.col("component") == F.col("main"), "place", "node")
        ranked = left.withColumn("pivot", (F.row_number().over(order) <= few) & (F.col("component") != F.col("main")))
        x, y = (left_side.select("region", F.struct("node", "place", "size", "apart", "component").alias(name)) for left_side, name in ((ranked.where("pivot"), "x"), (left, "y")))
        # By the triangle inequality, similar documents are about as far from any third one.
        window = F.coalesce(F.abs(F.col("x.apart") - F.col("y.apart")) <= 1 - percent / 100 + 1e-9, F.lit(True))
        pairs = x.join(y, "region").where(F.col("x.component") != F.col("y.component")).where(window)
        pairs = pairs.where(reachable(F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place"), percent))
        pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        found = saved(measure(pairs).where(close).select("a", "b"), "similar")
        if not found.isEmpty():
            links = links.union(found)
            groups = connected(links)
        left = ranked.where("NOT pivot").select("region", "node", "place", "size", "apart")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are connected by similar pairs.

    Two documents are similar when their sets of ``words``-word shingles, with
    A-Z in lower case, share at least ``percent`` percent of their union.
    Returns one row per row of ``docs``: its id, ``n_shingles`` and
    ``component_id``, the smallest id in its group.

    A text with fewer words is one shingle.  One without words, or null, has
    no shingles and is alone.  Rows with a null id take part; a group without
    any other id has a null ``component_id``.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def summarise(part: pa.RecordBatch) -> pa.RecordBatch:
        own = [(len(x), set_key(x), parity_sketch(x)) if len(x) else (0, None, None) for x in shingle_sets(part.column(1), words)]
        sizes, keys, sketches = zip(*own, strict=True)
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))], ["id", "n_shingles", "node", "sketch"])

    summaries = saved(map_texts(texts, summarise, f"id {kind}, n_shingles BIGINT, node BIGINT, sketch ARRAY<BIGINT>"), "shingle_counts")
    known = summaries.select("id", "n_shingles", "node")
    spark = docs.sparkSession
    bins = spark.sparkContext.broadcast(count_bins(texts.select("text"), lambda part: bin_of(shingles(*word_hashes(part.column(0)), words)[0])).astype(np.int32))

    def enter(part: pa.RecordBatch) -> pa.RecordBatch:
        pivots, places, sizes, nodes = [], [], [], []
        for own in shingle_sets(part.column(0), words):
            if len(own):
                count = len(own) - math.ceil(percent * len(own) / 100) + 1
                rarest = own[np.argsort(bins.value[bin_of(own)], kind="stable")[:count]]
                pivots.append(signed(rarest))
                places.append(np.arange(count))
                sizes.append(np.full(count, len(own)))
                nodes.append(np.full(count, set_key(own)))
        columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (pivots, nodes, places, sizes)]
        return pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32))], ["region", "node", "place", "size"])

    entered = map_texts(texts.select("text"), enter, "region BIGINT, node BIGINT, place INT, size INT")
    members = saved(crowded(entered), "regions")
    sketches = summaries.where("node IS NOT NULL").dropDuplicates(["node"]).select("node", F.col("n_shingles").alias("size"), "sketch")

    def measure(pairs: DataFrame) -> DataFrame:
        chosen = saved(plausible(pairs, sketches, percent), "plausible_pairs")
        # Bins of fixed size tell which sets may be needed; the joins on them are exact.
        used = chosen.select("a").union(chosen.select("b"))
        needed = spark.sparkContext.broadcast(count_bins(used, lambda part: node_bins(part.column(0).to_numpy())) > 0)

        def collect_sets(part: pa.RecordBatch) -> pa.RecordBatch | None:
            own = [(set_key(x), signed(x)) for x in shingle_sets(part.column(0), words) if len(x)]
            own = [x for x in own if needed.value[node_bins(np.array([x[0]]))[0]]]
            if not own:
                return None
            keys, found = zip(*own, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

        sets = map_texts(texts.select("text"), collect_sets, "node BIGINT, shingles ARRAY<BIGINT>")
        return distances(chosen, saved(sets.dropDuplicates(["node"]), "shingle_sets"))

    groups = join_regions(members, measure, percent)

    named = known.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("lowest"))
    grouped = named.join(lowest, "component", "left")
    return grouped.select(F.col("id").alias(id_column), "n_shingles", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("lowest")).alias("component_id"))


def node_bins(nodes: np.ndarray) -> np.ndarray:
    return nodes & ((1 << COUNT_BITS) - 1)


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, by shingles of five words."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
