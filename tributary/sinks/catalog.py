"""Catalog tables: publishing written tables under a name and copying them.

A keyed table is registered as an external Parquet table at its location, so
other jobs read it with ``spark.table(name)``; after each commit the table's
partitions are recovered and its cached listing refreshed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    return {r["col_name"]: (r["data_type"] or "") for r in rows}


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: str | None = None,
    partitions: list | None = None,
) -> None:
    """Register (or refresh) an external Parquet table ``name`` at ``location``.

    An external table of the same name at another location is re-registered
    here (dropping an external table leaves its files alone).  A managed table
    of that name is never touched: that raises instead.  ``partitions`` lists
    the partition values a commit wrote; they are added one by one instead of
    listing every partition folder again.
    """
    if spark.catalog.tableExists(name):
        info = _describe(spark, name)
        if info.get("Location", "").rstrip("/").removeprefix("file:") != location.rstrip("/").removeprefix("file:"):
            if info.get("Type", "").upper() != "EXTERNAL":
                raise ValueError(f"catalog table {name} exists and is not an external table")
            spark.sql(f"DROP TABLE {_quote(name)}")
    created = False
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(
            f"CREATE TABLE {_quote(name)} ({columns}) USING parquet{partitioned} "
            f"LOCATION {_literal(location)}"
        )
        created = True
    if partition_by:
        if created or partitions is None or any(p is None or p == "" for p in partitions):
            spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
        elif partitions:
            specs = " ".join(f"PARTITION (`{partition_by}` = {_literal(str(p))})" for p in partitions)
            spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(name)


def create_external_table(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Create an empty external Parquet table (no-op if it exists)."""
    if spark.catalog.tableExists(name):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING parquet LOCATION {_literal(location)}")


def insert_by_position(
    spark: SparkSession, source: str, target: str, columns: Sequence[str]
) -> None:
    """Append catalog table ``source`` to ``target``, matching columns by position.

    ``columns`` lists the source columns in the target's column order.  Each
    run appends again: running twice stores every row twice.
    """
    rows: DataFrame = spark.table(source).select(*columns)
    rows.write.insertInto(target, overwrite=False)
