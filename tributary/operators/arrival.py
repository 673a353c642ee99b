"""Values seen so far in arrival order, computed without a single-task window.

A running maximum over the whole topic in ``seq`` order is a prefix
computation.  Rows are range-partitioned by ``seq``; each partition's own
maximum is collected (one row per partition), giving every partition the
maximum of all earlier partitions; a window inside each partition finishes
the running value.  No task ever holds more than one range of the topic.
The session needs a checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def max_before(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``out``: the greatest ``value`` among rows earlier by
    ``order`` (NULL for the first row).  ``order`` must be unique."""
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    # Range bounds come from a sample, so the partition of each row is fixed
    # by a reliable checkpoint before it is used twice.
    ranged = df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    tops = sorted(
        (r["_part"], r["top"]) for r in ranged.groupBy("_part").agg(F.max(value).alias("top")).collect()
    )
    carried, best = [], None
    for part, top in tops:
        carried.append((part, best))
        if top is not None and (best is None or top > best):
            best = top
    value_type = df.schema[value].dataType.simpleString()
    carry = spark.createDataFrame(carried or [(0, None)], f"_part INT, _carry {value_type}")
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(carry), "_part")
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(within)))
        .drop("_part", "_carry")
    )


def number_rows(df: DataFrame, order: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``out``: how many rows come before each by ``order``, which must be unique."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions or spark.sparkContext.defaultParallelism, order)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint()
    starts, total = [], 0
    for part, count in ranged.groupBy("_part").count().orderBy("_part").collect():
        starts.append((part, total))
        total += count
    earlier = spark.createDataFrame(starts, "_part INT, _start BIGINT")
    place = F.col("_start") + F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    return ranged.join(F.broadcast(earlier), "_part").withColumn(out, place).drop("_part", "_start")
