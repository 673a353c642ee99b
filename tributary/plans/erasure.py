"""Users erased on request: from the keyed table, its history and its replicas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import stamp
from tributary.plans.reconcile import stored_index
from tributary.plans.replicas import USER_ROW_COLUMNS, WAREHOUSE_SCHEMA_DDL, user_document, warehouse_rows
from tributary.session import new_work_dir, prepare_session
from tributary.sinks.keyed import SEQ, KeyedTable
from tributary.sources.tables import read_table

COMMITTED_USER_SCHEMA = (
    "userId STRING, name STRING, createTime STRING, address STRING, age INT, sex INT, "
    "ts TIMESTAMP_NTZ, partition_day STRING, commit_time TIMESTAMP_NTZ"
)


def changes_to_erase(history: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored rows (``userId``, ``_seq``) that the requests cover.

    A request covers what was committed up to its time, so a user who came
    back later keeps the newer rows."""
    asked = requests.groupBy("userId").agg(F.max("requested_at").alias("requested_at"))
    return history.join(asked, "userId").where("commit_time <= requested_at").select("userId", SEQ)


def bring_in_line(replica: KeyedTable, wanted: DataFrame, asked: DataFrame, compared: list[str]) -> None:
    """Let ``replica`` hold the rows ``wanted``, and no others, for the keys ``asked``.

    Rows are the same if the columns ``compared`` are.  Only rows that differ
    are removed or written."""

    def without(rows: DataFrame, others: DataFrame) -> DataFrame:
        same = reduce(lambda a, b: a & b, [F.col(f"a.`{name}`").eqNullSafe(F.col(f"b.`{name}`")) for name in compared])
        return rows.alias("a").join(others.select(*compared).alias("b"), same, "left_anti")

    replica.erase(without(replica.history().join(asked, replica.keys, "left_semi"), wanted).select(*replica.keys, SEQ))
    replica.upsert(without(wanted, replica.history()), replica.next_repair())


def erase(table: KeyedTable, index: KeyedTable, warehouse: KeyedTable, requests: DataFrame, load_time: object | None = None) -> None:
    """Erase the users who asked for it from the table and from both replicas.

    Requests without a user id or a time erase nothing.  Running again
    changes nothing, and finishes a run that was stopped."""
    requests = requests.where("userId IS NOT NULL AND requested_at IS NOT NULL")
    table.erase(changes_to_erase(table.history(), requests))
    asked = requests.select("userId").distinct()
    rows = table.read_with_seq().join(asked, "userId", "left_semi")
    documents = rows.select(F.col("userId").alias("doc_id"), user_document().alias("doc"), "ts", SEQ)
    bring_in_line(index, documents, asked.withColumnRenamed("userId", "doc_id"), ["doc_id", "doc"])
    bring_in_line(warehouse, rows.select(*USER_ROW_COLUMNS, stamp(load_time).alias("update_time"), SEQ), asked, USER_ROW_COLUMNS)


def stored_users(changes: DataFrame, docs: DataFrame, path: str) -> tuple[KeyedTable, KeyedTable, KeyedTable]:
    """The keyed user table with its history, its search index and its warehouse copy."""
    spark = changes.sparkSession
    table = KeyedTable(spark, f"{path}/table", COMMITTED_USER_SCHEMA, ["userId"], ["ts"])
    table.load_commits(changes, "commit_seq")
    warehouse = KeyedTable(spark, f"{path}/warehouse", WAREHOUSE_SCHEMA_DDL, ["userId"], ["ts"])
    warehouse.upsert(warehouse_rows(changes).withColumn(SEQ, F.lit(0).cast("bigint")), 0)
    return table, stored_index(docs, f"{path}/index"), warehouse


def erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed user table after all erasure requests were carried out."""
    prepare_session(spark)
    changes, docs = read_table(spark, tables_dir, "user_changes"), read_table(spark, tables_dir, "index_docs")
    table, index, warehouse = stored_users(changes, docs, new_work_dir(spark, "erase_users"))
    erase(table, index, warehouse, read_table(spark, tables_dir, "erasure_requests"))
    return table.read().select(*USER_ROW_COLUMNS)


USERS_AFTER_ERASURE_SQL = """
WITH asked AS (SELECT userId, max(requested_at) AS requested_at FROM erasure_requests GROUP BY userId)
SELECT userId, name, createTime, address, age, sex, ts, partition_day
FROM user_changes LEFT JOIN asked USING (userId)
WHERE requested_at IS NULL OR commit_time > requested_at
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, commit_seq DESC) = 1
"""
