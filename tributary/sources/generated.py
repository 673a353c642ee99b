"""Generated rows for seeding a table: a rate stream or a bounded range.

Every column is computed from the row number and a seed, so a rerun gives the
same rows and generation runs on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEED_SCHEMA = "uuid STRING, name STRING, age INT, ts TIMESTAMP_NTZ, partition STRING"


def _columns(n: Column, seed: int, start: str) -> list[Column]:
    h = F.xxhash64(n, F.lit(seed))
    return [
        F.sha2(F.concat_ws(":", F.lit(str(seed)), n.cast("string")), 256).substr(1, 32).alias("uuid"),
        F.concat(F.lit("name_"), F.abs(h % 100000).cast("string")).alias("name"),
        (F.abs(h % 80) + 10).cast("int").alias("age"),
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(secs=n.cast("int"))).alias("ts"),
        F.concat(F.lit("par"), (F.abs(h % 4) + 1).cast("string")).alias("partition"),
    ]


def generated_rows(spark: SparkSession, rows: int, *, seed: int = 42, start: str = "2024-01-01 00:00:00") -> DataFrame:
    """``rows`` generated rows ``uuid, name, age, ts, partition``."""
    return spark.range(rows).select(*_columns(F.col("id"), seed, start))


def generated_stream(
    spark: SparkSession, rows_per_second: int = 1, *, seed: int = 42, start: str = "2024-01-01 00:00:00"
) -> DataFrame:
    """The same rows as an unbounded stream at a set rate."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(*_columns(F.col("value"), seed, start))
