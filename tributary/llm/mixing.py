"""Mixing sources to target weights by fair scheduling of blocks.

Each source is cut into blocks of documents.  Time is counted in slots of one
block.  With weight w, a source's block i is released at floor(i / w) and due
by ceil((i + 1) / w).  Each slot takes the released block with the earliest
deadline.  So at any time, while it lasts, a source is less than one block
away from its share.

The schedule covers the whole input and uses the weights as exact fractions, so
no rounding adds up.  A slot for which no block is released stays empty.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import read_table, set_apart

BLOCK_DOCUMENTS = 16
# A source with a smaller share than this follows after all others.
LEAST_SHARE = 1e-12
BROADCAST_BLOCKS = 1_000_000
SMOOTHING = 0.5
ROWS_PER_BUCKET = 20_000


def schedule(blocks: Mapping[str | None, int], weights: Mapping[str | None, float] | None = None) -> list[tuple[str | None, int, int, int, int]]:
    """Every block as (source, its block, release, deadline, slot), by slot.

    ``blocks`` gives each source's number of blocks, and its weight too if
    there are no ``weights``.
    """
    order = sorted((name for name, n in blocks.items() if n), key=lambda name: (name is None, str(name)))
    exact = {name: Fraction((weights or blocks)[name]) for name in order}
    least = Fraction(LEAST_SHARE) * sum(exact.values())
    last = [name for name in order if exact[name] <= max(least, 0)]
    order = [name for name in order if name not in last]
    scale = lcm(*(exact[name].denominator for name in order))
    parts = [int(exact[name] * scale) for name in order]
    total = sum(parts)

    waiting = [(0, rank, 0) for rank in range(len(order))]
    ready: list[tuple[int, int, int, int]] = []
    out, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, rank, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * total // parts[rank]), rank, i, release))
            if i + 1 < blocks[order[rank]]:
                heapq.heappush(waiting, ((i + 1) * total // parts[rank], rank, i + 1))
        deadline, rank, i, release = heapq.heappop(ready)
        out.append((order[rank], i, release, deadline, slot))
        slot += 1
    if last:
        rest = schedule({name: blocks[name] for name in last}, dict.fromkeys(last, 1))
        out += [(name, i, release + slot, deadline + slot, at + slot) for name, i, release, deadline, at in rest]
    return out


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source_column: str = "source", id_column: str = "doc_id", block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``docs`` with the columns ``mix_slot`` and ``mix_place`` that order the mix.

    ``weights`` gives each source's target share; sources it doesn't name
    share the smallest weight given.  Without it, a source weighs its number
    of documents to the power of one half, so small sources gain and large
    ones still lead.  No row is dropped or repeated: when a source runs out,
    the others go on in their proportions.

    ``mix_block``, ``mix_release`` and ``mix_deadline`` show a block's number
    in its source and its window of slots.  Within a source the order is
    pseudo-random.  Null is a source like any other.  Columns of ``docs`` with
    these names are replaced.  One row per source is gathered on the driver,
    which schedules all blocks.
    """
    own = ["mix_slot", "mix_place", "mix_block", "mix_release", "mix_deadline"]
    docs = docs.drop(*own)
    given = docs.columns
    docs, (source_column, id_column) = set_apart(docs, source_column, id_column)
    counts = {row[0]: row[1] for row in docs.groupBy(F.col(source_column).cast("string")).count().collect()}
    weights = {name if name is None else str(name): weight for name, weight in (weights or {}).items()}
    least = min(weights.values(), default=0)
    targets = {name: (weights.get(name, least) if weights else n**SMOOTHING) for name, n in counts.items()}
    plan = schedule({name: -(-n // block_documents) for name, n in counts.items()}, targets)
    kinds = {"turn_source": pa.string(), "turn_block": pa.int64(), "mix_release": pa.int64(), "mix_deadline": pa.int64(), "mix_slot": pa.int64()}
    columns = zip(*plan, strict=True) if plan else [[]] * len(kinds)
    turns = docs.sparkSession.createDataFrame(pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)], names=list(kinds)))

    # Rank the documents of a source in buckets, so that no task holds a whole source.
    spread = F.xxhash64(F.col(id_column))
    buckets = max(1, sum(counts.values()) // ROWS_PER_BUCKET)
    placed = docs.withColumn("mix_bucket", F.pmod(spread, F.lit(buckets))).withColumn("mix_source", F.col(source_column).cast("string"))
    sizes = placed.groupBy("mix_source", "mix_bucket").agg(F.count("*").alias("mix_size"))
    before = F.sum("mix_size").over(Window.partitionBy("mix_source").orderBy("mix_bucket")) - F.col("mix_size")
    starts = sizes.select(F.col("mix_source").alias("from_source"), F.col("mix_bucket").alias("from_bucket"), before.alias("mix_before"))
    ranked = placed.withColumn("mix_rank", F.row_number().over(Window.partitionBy("mix_source", "mix_bucket").orderBy(spread, F.col(id_column))) - 1)
    ranked = ranked.join(starts, F.col("mix_source").eqNullSafe(F.col("from_source")) & (F.col("mix_bucket") == F.col("from_bucket")))
    rank: Column = F.col("mix_before") + F.col("mix_rank")
    ranked = ranked.withColumn("mix_block", F.floor(rank / block_documents)).withColumn("mix_place", rank % block_documents)

    if len(plan) <= BROADCAST_BLOCKS:
        turns = F.broadcast(turns)
    timed = ranked.join(turns, F.col("mix_source").eqNullSafe(F.col("turn_source")) & (F.col("mix_block") == F.col("turn_block")))
    return timed.select(*docs.columns, *own).toDF(*given, *own)


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix`` laid out in the order of the mix, without its columns."""
    ordered = mixed.repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place")
    return ordered.drop("mix_slot", "mix_place", "mix_block", "mix_release", "mix_deadline")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mix of all sources."""
    return mix(read_table(spark, tables_dir, "documents").select("doc_id", "source"))
