"""Replicas of the keyed user table: snapshots, change feeds, warehouse,
search index, catalog copies and published records.

The keyed user table is given as its change log ``user_changes``: one row per
key and commit.  Reading the table "as of now" is the latest row per key;
every replica keeps one row per user by the same rule, so a late commit with
an older ``ts`` never replaces a newer row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.functions import (
    field,
    format_millis,
    with_parsed,
    parse_timestamp,
    record_to_json,
    stamp,
    strict_int,
    text_only,
)
from tributary.operators.latest import latest_per_key
from tributary.sources.tables import read_table

USER_ROW_COLUMNS = ["userId", "name", "createTime", "address", "age", "sex", "ts", "partition_day"]
CHANGE_COLUMNS = ["commit_seq", "commit_time", *USER_ROW_COLUMNS]
WAREHOUSE_COLUMNS = [*USER_ROW_COLUMNS, "update_time"]
INDEX_DOC_SCHEMA = (
    "userId STRING, name STRING, createTime STRING, address STRING, age INT, sex INT, "
    "ts STRING, partition_day STRING"
)
# Column order of the catalog copy: values are inserted by position.
CATALOG_COPY_ORDER = ["userId", "name", "age", "address", "sex", "ts", "createTime", "partition_day"]
CATALOG_COPY_SCHEMA = (
    "userid STRING, name STRING, age INT, address STRING, sex INT, ts TIMESTAMP_NTZ, "
    "createtime STRING, partition_day STRING"
)
WAREHOUSE_SCHEMA_DDL = (
    "userId STRING, name STRING, createTime STRING, address STRING, age INT, sex INT, "
    "ts TIMESTAMP_NTZ, partition_day STRING, update_time TIMESTAMP_NTZ"
)


def current_rows(changes: DataFrame, after_commit: int | None = None) -> DataFrame:
    """The table as of now (or the rows changed after ``after_commit``): per
    userId the change row with the greatest ts, NULL lowest, ties to the
    greater commit_seq."""
    if after_commit is not None:
        changes = changes.filter(F.col("commit_seq") > F.lit(after_commit))
    return latest_per_key(changes.select(*CHANGE_COLUMNS), ["userId"], ["ts", "commit_seq"])


def user_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every user, read from the change log."""
    return current_rows(read_table(spark, tables_dir, "user_changes"))


def user_changes_incremental(spark: SparkSession, tables_dir: str, after_commit: int = 0) -> DataFrame:
    """The newest row of each user changed after commit ``after_commit``."""
    return current_rows(read_table(spark, tables_dir, "user_changes"), after_commit)


def changes_after(changes: DataFrame, after_commit: int | None = None) -> DataFrame:
    """Every change row after a commit, unmerged: ``commit_seq`` and the row."""
    if after_commit is not None:
        changes = changes.filter(F.col("commit_seq") > F.lit(after_commit))
    return changes.select("commit_seq", *USER_ROW_COLUMNS)


def follow_user_changes(spark: SparkSession, tables_dir: str, after_commit: int | None = None) -> DataFrame:
    """Each change row of the user table after a starting commit (default: all)."""
    return changes_after(read_table(spark, tables_dir, "user_changes"), after_commit)


def warehouse_rows(changes: DataFrame, load_time: object | None = None) -> DataFrame:
    """The warehouse copy: the current row per user stamped with the load time."""
    return current_rows(changes).select(*USER_ROW_COLUMNS, stamp(load_time).alias("update_time"))


def table_to_warehouse(spark: SparkSession, tables_dir: str, load_time: object | None = None) -> DataFrame:
    """The warehouse table replicated from the user table's changes."""
    return warehouse_rows(read_table(spark, tables_dir, "user_changes"), load_time)


def user_document() -> Column:
    """The JSON document of a user row.  Times are written as
    ``yyyy-MM-dd HH:mm:ss.SSS`` text; NULL fields are left out."""
    return record_to_json(*USER_ROW_COLUMNS[:6], format_millis("ts").alias("ts"), "partition_day")


def index_documents(rows: DataFrame) -> DataFrame:
    """Search-index documents of user rows: ``doc_id`` and the JSON ``doc``."""
    return rows.select(F.col("userId").alias("doc_id"), user_document().alias("doc"))


def document_fields(docs: DataFrame) -> DataFrame:
    """Index documents ``(doc_id, doc)`` shown as ``doc_id`` and the typed
    fields the document holds (its own ``userId`` included)."""
    parsed = with_parsed(docs.select("doc_id", "doc"), "doc")
    obj = F.col("_obj")
    return parsed.select(
        "doc_id",
        text_only(field(obj, "userId")).alias("userId"),
        text_only(field(obj, "name")).alias("name"),
        text_only(field(obj, "createTime")).alias("createTime"),
        text_only(field(obj, "address")).alias("address"),
        strict_int(field(obj, "age"), 32).alias("age"),
        strict_int(field(obj, "sex"), 32).alias("sex"),
        parse_timestamp(text_only(field(obj, "ts"))).alias("ts"),
        text_only(field(obj, "partition_day")).alias("partition_day"),
    )


def documents_as_rows(docs: DataFrame, *others: str) -> DataFrame:
    """Typed user rows from index documents ``(doc_id, doc)``.

    Text fields are NULL when absent or not text; age and sex are integers or
    integer text, else NULL; ts is parsed from ``yyyy-MM-dd HH:mm:ss[.SSS]``
    text only.  A document that is not a JSON object yields NULL fields.
    ``others`` names columns of ``docs`` to keep.
    """
    parsed = with_parsed(docs.select("doc_id", "doc", *others), "doc")
    obj = F.col("_obj")
    return parsed.select(
        F.col("doc_id").alias("userId"),
        text_only(field(obj, "name")).alias("name"),
        text_only(field(obj, "createTime")).alias("createTime"),
        text_only(field(obj, "address")).alias("address"),
        strict_int(field(obj, "age"), 32).alias("age"),
        strict_int(field(obj, "sex"), 32).alias("sex"),
        parse_timestamp(text_only(field(obj, "ts"))).alias("ts"),
        text_only(field(obj, "partition_day")).alias("partition_day"),
        *others,
    )


def table_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One search document per user, shown as ``doc_id`` and its fields."""
    current = current_rows(read_table(spark, tables_dir, "user_changes"))
    return current.select(F.col("userId").alias("doc_id"), *USER_ROW_COLUMNS)


def index_to_warehouse(spark: SparkSession, tables_dir: str, load_time: object | None = None) -> DataFrame:
    """The search index read as typed rows and stamped for the warehouse."""
    rows = documents_as_rows(read_table(spark, tables_dir, "index_docs"))
    return rows.select(*USER_ROW_COLUMNS, stamp(load_time).alias("update_time"))


def publish_records(changes: DataFrame) -> DataFrame:
    """One JSON message per change row: ``commit_seq, userId, value``."""
    return changes.select("commit_seq", "userId", user_document().alias("value"))


def publish_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user change rows serialized as JSON messages for a topic."""
    return publish_records(read_table(spark, tables_dir, "user_changes"))


LATEST_USER_ROW_SQL = """
SELECT commit_seq, commit_time, userId, name, createTime, address, age, sex, ts, partition_day
FROM user_changes
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, commit_seq DESC) = 1
"""

USER_CHANGE_ROWS_SQL = """
SELECT commit_seq, userId, name, createTime, address, age, sex, ts, partition_day FROM user_changes
"""

USER_INDEX_DOCUMENTS_SQL = """
SELECT userId AS doc_id, userId, name, createTime, address, age, sex, ts, partition_day
FROM user_changes
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, commit_seq DESC) = 1
"""

CATALOG_COPY_SQL = """
SELECT userId AS userid, name, age, address, sex, ts, createTime AS createtime, partition_day
FROM user_changes
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, commit_seq DESC) = 1
"""


def catalog_copy(
    spark: SparkSession,
    tables_dir: str,
    *,
    source_name: str = "user_table",
    target_name: str = "user_table_copy",
    work_dir: str | None = None,
) -> DataFrame:
    """Copy the catalog user table into another catalog table, in batch.

    The keyed user table (its current rows) is published in the catalog as
    ``source_name``; ``target_name`` is an external table whose columns follow
    a new order, and rows are appended to it by column position.  Each run
    appends again: a target that the catalog already has keeps its rows.
    """
    from tributary.session import new_work_dir
    from tributary.sinks.catalog import create_external_table, insert_by_position, register_table

    work = work_dir or new_work_dir(spark, "catalog_copy")
    source = current_rows(read_table(spark, tables_dir, "user_changes")).select(*USER_ROW_COLUMNS)
    snapshot = f"{work}/source-{uuid.uuid4().hex}"
    source.write.parquet(snapshot)
    register_table(spark, source_name, snapshot, source.schema)
    create_external_table(spark, target_name, f"{work}/target", StructType.fromDDL(CATALOG_COPY_SCHEMA))
    insert_by_position(spark, source_name, target_name, CATALOG_COPY_ORDER)
    spark.catalog.refreshTable(target_name)
    return spark.table(target_name)


def load_index_to_warehouse(
    spark: SparkSession,
    tables_dir: str,
    *,
    load_time: object | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Read the search index as typed rows and upsert them, stamped with the
    load time, into a warehouse table keyed by userId; returns the table."""
    from tributary.session import new_work_dir
    from tributary.sinks.keyed import SEQ, KeyedTable

    work = work_dir or new_work_dir(spark, "index_to_warehouse")
    warehouse = KeyedTable(spark, f"{work}/warehouse", WAREHOUSE_SCHEMA_DDL, ["userId"], ["ts"], None)
    rows = documents_as_rows(read_table(spark, tables_dir, "index_docs"))
    warehouse.upsert(
        rows.select(*USER_ROW_COLUMNS, stamp(load_time).alias("update_time"), F.lit(0).cast("bigint").alias(SEQ)),
        0,
    )
    return warehouse.read()

USER_ROWS_CHANGED_AFTER_FIRST_COMMIT_SQL = """
SELECT commit_seq, commit_time, userId, name, createTime, address, age, sex, ts, partition_day
FROM user_changes WHERE commit_seq > 0
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, commit_seq DESC) = 1
"""


def image_records(spark: SparkSession, tables_dir: str, image_folder: str) -> DataFrame:
    """Current user rows with their image file attached, as JSON messages
    ``userId, value`` ready for publishing (the image as one-line Base64).

    A file is named by its user's id, URL-encoded, so ids may hold any character."""
    from tributary.sources.files import attach_files, read_binary_files

    users = current_rows(read_table(spark, tables_dir, "user_changes")).select(*USER_ROW_COLUMNS)
    named = users.withColumn("file", F.url_encode("userId"))
    with_images = attach_files(named, read_binary_files(spark, image_folder), "file")
    value = record_to_json(
        *USER_ROW_COLUMNS[:6], format_millis("ts").alias("ts"), "partition_day", "image"
    )
    return with_images.select("userId", value.alias("value"))
