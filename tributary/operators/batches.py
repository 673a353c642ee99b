"""Numbering messages into bounded batches, in arrival order.

A consumer takes a topic in batches of at most ``max_messages`` messages and
``max_bytes`` bytes of values, which arrived within ``max_seconds``.  The numbering is computed as a distributed
Spark job:

1. Messages are range-partitioned by ``seq`` and sorted within partitions,
   so partition ``i`` holds an earlier stretch of the topic than ``i + 1``.
2. Each partition is cut into batches by one ordered pass (pandas inside the
   task, vectorized per Arrow batch).  Batches never span partitions, so the
   pass needs no data from other tasks.
3. The number of batches per partition (one row per partition) gives every
   partition its first batch number; adding it makes numbers global.

Within a partition, messages are grouped 100 at a time and each group is cut
where its running byte count crosses a multiple of half the byte limit, or
around any message larger than that half.  A group is also cut where the
arrival times enter another stretch of ``max_seconds``.  Every batch therefore holds at
most ``max_messages`` messages and at most ``max_bytes`` bytes (a single
message larger than the limit forms a batch of its own), and batches follow
arrival order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCAL_SCHEMA = "seq BIGINT, value STRING, part INT, local_batch BIGINT"


def _cutter(max_messages: int, max_bytes: int):
    half = max(1, max_bytes // 2)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = 0  # position of the next message within the partition
        last_stretch = -np.inf
        last_group, last_slot, last_big, last_bytes, batch = -1, -1, False, 0, -1
        for frame in frames:
            if frame.empty:
                continue
            sizes = frame["size"].fillna(0).to_numpy(np.int64)
            group = (index + np.arange(len(frame), dtype=np.int64)) // max_messages
            # Bytes so far within each group, continuing the group that the
            # previous Arrow batch left open.
            cum_end = pd.Series(sizes).groupby(group).cumsum().to_numpy()
            cum_end = cum_end + np.where(group == last_group, last_bytes, 0)
            slot = (cum_end - 1) // half
            big = sizes > half
            # A message without an arrival time joins the stretch before it.
            stretch = pd.Series(np.concatenate([[last_stretch], frame["stretch"].to_numpy(np.float64, na_value=np.nan)])).ffill().to_numpy()
            boundary = (
                (group != np.concatenate([[last_group], group[:-1]]))
                | (slot != np.concatenate([[last_slot], slot[:-1]]))
                | big
                | np.concatenate([[last_big], big[:-1]])
                | (stretch[1:] != stretch[:-1])
            )
            local = batch + np.cumsum(boundary)
            batch = int(local[-1])
            last_group, last_slot, last_big = int(group[-1]), int(slot[-1]), bool(big[-1])
            last_bytes, last_stretch = int(cum_end[-1]), stretch[-1]
            index += len(frame)
            yield pd.DataFrame(
                {
                    "seq": frame["seq"].to_numpy(),
                    "value": frame["value"],
                    "part": frame["part"].to_numpy(),
                    "local_batch": local,
                }
            )

    return cut


def bounded_batches(
    messages: DataFrame,
    staging_path: str,
    *,
    max_messages: int = 100,
    max_bytes: int = 1 << 20,
    max_seconds: int = 2,
    partitions: int | None = None,
    first_batch: int = 0,
) -> DataFrame:
    """Number distinct messages ``(seq, value)`` into bounded batches.

    With a column ``arrived_at``, the messages of a batch arrived less than
    ``max_seconds`` apart; a message without a time is free of this limit.

    Returns ``seq, value, batch`` with batches numbered from ``first_batch``
    upward in arrival order.  The per-partition pass is kept in a new
    folder under ``staging_path`` (shared storage), so the global numbering
    reads fixed input.
    """
    spark = messages.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    stretch = F.lit(None)
    if "arrived_at" in messages.columns:
        # Counted from the clock's fields, so that no time zone shifts them.
        at = F.col("arrived_at")
        seconds = F.unix_date(F.to_date(at)).cast("bigint") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
        stretch = F.floor(seconds / max_seconds)
    ranged = (
        messages.dropDuplicates(["seq"])
        .repartitionByRange(n, "seq")
        .sortWithinPartitions("seq")
        .withColumn("part", F.spark_partition_id())
        # Byte length of each value, computed in the JVM before the pass.
        .withColumn("size", F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint"))
        .withColumn("stretch", stretch.cast("bigint"))
    )
    local = ranged.mapInPandas(_cutter(max_messages, max_bytes), LOCAL_SCHEMA)
    staged_path = f"{staging_path.rstrip('/')}/run={uuid.uuid4().hex}"
    local.write.parquet(staged_path)
    staged = spark.read.schema(LOCAL_SCHEMA).parquet(staged_path)
    # One row per partition: how many batches it holds.
    counts = sorted(
        (r["part"], r["n"])
        for r in staged.groupBy("part").agg((F.max("local_batch") + 1).alias("n")).collect()
    )
    offsets, total = [], first_batch
    for part, count in counts:
        offsets.append((part, total))
        total += int(count)
    first = spark.createDataFrame(offsets or [(0, first_batch)], "part INT, first BIGINT")
    return staged.join(F.broadcast(first), "part").select(
        "seq", "value", (F.col("first") + F.col("local_batch")).alias("batch")
    )
