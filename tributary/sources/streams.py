"""Streaming sources: topics and table change logs read as unbounded tables.

Deployed jobs read a broker (``format("kafka")`` with ``startingOffsets``) or a
table format's change feed.  The same jobs run locally over Parquet folders
through Spark's file stream source, which records what it has read in the
query checkpoint, so a restarted job neither repeats nor skips input.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import MESSAGE_SCHEMA


def _file_stream(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if os.path.isfile(path):
        # A single local file: stream its folder, limited to that file.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def topic_stream(
    spark: SparkSession,
    topic: str | Mapping[str, str],
    *,
    after_seq: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages ``(seq, value)`` of a topic, as a stream.

    ``topic`` is a folder of Parquet files or the options of a broker topic:
    the servers, the topic, where to start (``startingOffsets``) and how much
    a batch takes (``maxOffsetsPerTrigger``).  ``format`` among them names
    another source than ``kafka``.  ``after_seq`` keeps only messages that
    arrived after a start position (see :func:`latest_position`)."""
    if isinstance(topic, Mapping):
        options = dict(topic)
        return broker_stream(spark, options, options.pop("format", "kafka"))
    stream = _file_stream(spark, topic, MESSAGE_SCHEMA, max_files_per_trigger)
    if after_seq is not None:
        stream = stream.filter(F.col("seq") > F.lit(after_seq))
    return stream


def broker_messages(raw: DataFrame, partition_bits: int = 16) -> DataFrame:
    """Broker records (``partition``, ``offset``, binary ``value``) as
    ``(seq, value)``.

    ``seq`` orders messages within a partition by offset; the partition
    number fills the low bits so that ``seq`` is unique across the topic."""
    seq = (F.col("offset") * F.lit(1 << partition_bits) + F.col("partition")).cast("bigint")
    return raw.select(seq.alias("seq"), F.col("value").cast("string").alias("value"))


def broker_stream(spark: SparkSession, options: dict[str, str], fmt: str = "kafka") -> DataFrame:
    """Messages of a broker topic as a stream of ``(seq, value)``; ``options``
    name the servers, the topic and ``startingOffsets`` (earliest or latest)."""
    return broker_messages(spark.readStream.format(fmt).options(**options).load())


def latest_position(spark: SparkSession, path: str, state_dir: str) -> int:
    """The start position of a job that starts at the latest message.

    On first start this is the greatest ``seq`` present, recorded under
    ``state_dir``; a resumed job reads the recorded value back, so its start
    position never moves."""
    marker = f"{state_dir.rstrip('/')}/start_position"
    try:
        row = spark.read.schema("seq BIGINT").parquet(marker).first()
        if row is not None:
            return int(row["seq"]) if row["seq"] is not None else -(1 << 63)
    except Exception:
        pass
    top = spark.read.schema(MESSAGE_SCHEMA).parquet(path).agg(F.max("seq").alias("seq"))
    top.coalesce(1).write.parquet(marker)
    value = spark.read.schema("seq BIGINT").parquet(marker).first()["seq"]
    return int(value) if value is not None else -(1 << 63)


def change_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change rows of a keyed table's change log, as a stream from the first commit."""
    return _file_stream(spark, path, schema, max_files_per_trigger)
