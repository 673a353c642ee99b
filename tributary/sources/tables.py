"""Batch sources: topic snapshots, dimension and rule tables, change logs.

Tables live as Parquet under a folder given by the caller, one
``<name>.parquet`` entry (a file or a folder of part files) per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.decode import MESSAGE_SCHEMA

USER_DIM_SCHEMA = "userID STRING, userName STRING, userAge INT"
LAYOUT_RULES_SCHEMA = (
    "id INT, sourceCategory STRING, userId STRING, name STRING, createTime STRING, "
    "address STRING, age STRING, sex STRING, image STRING, partitionDay STRING"
)
ROUTE_RULES_SCHEMA = (
    "id STRING, targetTable STRING, targetField STRING, targetType STRING, "
    "sourceField STRING, sourceType STRING"
)
USER_CHANGES_SCHEMA = (
    "commit_seq BIGINT, commit_time TIMESTAMP_NTZ, userId STRING, name STRING, "
    "createTime STRING, address STRING, age INT, sex INT, ts TIMESTAMP_NTZ, partition_day STRING"
)
INDEX_DOCS_SCHEMA = "doc_id STRING, doc STRING"
ERASURE_REQUESTS_SCHEMA = "request_id BIGINT, userId STRING, requested_at TIMESTAMP_NTZ"

SCHEMAS = {
    "user_dim": USER_DIM_SCHEMA,
    "layout_rules": LAYOUT_RULES_SCHEMA,
    "route_rules": ROUTE_RULES_SCHEMA,
    "user_changes": USER_CHANGES_SCHEMA,
    "index_docs": INDEX_DOCS_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "event_arrivals": "seq BIGINT, arrived_at TIMESTAMP_NTZ",
    "user_messages": MESSAGE_SCHEMA,
    "envelopes": MESSAGE_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "profile_messages": MESSAGE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (never inferred from data)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every task slot when the input arrives in fewer
    partitions than that (a few large files, or a small micro-batch), so that
    message parsing runs in parallel.  Input already split at least that
    finely is left as it is, with no shuffle."""
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to partitions (Spark Connect) read
        # input as it is split.
        return df
    return df.repartition(slots) if parts < slots else df


def read_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """All messages of a topic as a batch: ``seq BIGINT, value STRING``."""
    return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, topic)))
