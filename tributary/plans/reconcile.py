"""The keyed user table against its search index: what differs, and the repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans.replicas import USER_ROW_COLUMNS, current_rows, documents_as_rows, user_document
from tributary.session import new_work_dir, prepare_session
from tributary.sinks.keyed import SEQ, KeyedTable
from tributary.sources.tables import read_table

INDEX_SCHEMA = "doc_id STRING, doc STRING, ts TIMESTAMP_NTZ"
# Problems that writing the table's row to the index mends.
REPAIRED = ["missing", "behind", "different"]


def index_differences(changes: DataFrame, index: DataFrame) -> DataFrame:
    """Every user on whom the table and the index disagree.

    ``index`` has ``doc_id``, ``doc`` and ``_seq``.  Returns ``userId``,
    ``problem`` and both times, and the two rows as ``row`` and ``found``.
    The index can lack a user (``missing``), hold one that the table lacks
    (``extra``), or hold an older row (``behind``), a newer one (``ahead``) or
    another one of the same time (``different``).  A null time is the oldest.
    """
    fields = F.struct(*USER_ROW_COLUMNS[1:])
    table = current_rows(changes).select("userId", fields.alias("row"), F.col("commit_seq").alias("commit"))
    found = documents_as_rows(index, SEQ).select("userId", fields.alias("found"), F.struct(SEQ).alias("stored"))
    both = table.join(found, "userId", "full")
    ours, theirs = F.col("row.ts"), F.col("found.ts")
    problem = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("commit").isNull(), "extra")
        .when(F.coalesce(theirs < ours, theirs.isNull() & ours.isNotNull()), "behind")
        .when(F.coalesce(theirs > ours, ours.isNull() & theirs.isNotNull()), "ahead")
        .when(~F.col("row").eqNullSafe(F.col("found")), "different")
    )
    return both.withColumn("problem", problem).where("problem IS NOT NULL").select(
        "userId", "problem", ours.alias("table_ts"), theirs.alias("index_ts"), "row", "commit", "stored"
    )


def repair_index(index: KeyedTable, differences: DataFrame) -> None:
    """Write the table's row to the index wherever it isn't newer there.

    A repair counts as later than the document it replaces.  Repairs that are
    cut short can simply run again."""
    rows = differences.where(F.col("problem").isin(REPAIRED)).select("userId", "row.*", "commit", F.col(f"stored.{SEQ}").alias("replaced"))
    order = F.greatest("commit", F.coalesce(F.col("replaced") + 1, "commit"))
    index.upsert(rows.select(F.col("userId").alias("doc_id"), user_document().alias("doc"), "ts", order.alias(SEQ)), index.next_repair())


def reconcile(changes: DataFrame, index: KeyedTable) -> DataFrame:
    """Bring the index up to date; returns the differences as they were before."""
    work = new_work_dir(changes.sparkSession, "index_differences")
    index_differences(changes, index.read_with_seq()).write.parquet(work)
    differences = changes.sparkSession.read.parquet(work)
    repair_index(index, differences)
    return differences.select("userId", "problem", "table_ts", "index_ts")


def stored_index(docs: DataFrame, path: str) -> KeyedTable:
    """A search index that holds the documents ``docs`` (``doc_id``, ``doc``)."""
    index = KeyedTable(docs.sparkSession, path, INDEX_SCHEMA, ["doc_id"], ["ts"])
    times = documents_as_rows(docs, "doc").select(F.col("userId").alias("doc_id"), "doc", "ts", F.lit(0).cast("bigint").alias(SEQ))
    index.upsert(times, 0)
    return index


def reconcile_user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the index of the user table with the table's change log."""
    prepare_session(spark)
    index = stored_index(read_table(spark, tables_dir, "index_docs"), new_work_dir(spark, "user_index"))
    return reconcile(read_table(spark, tables_dir, "user_changes"), index)
