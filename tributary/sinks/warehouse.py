"""Warehouse loads: appends over JDBC, inserts naming some columns, and
per-target appends of routed rows.

Writes go through Spark's JDBC writer in batches (``batchsize``), one
connection per task, instead of one statement per row.  A keyed warehouse
table is upserted through :class:`tributary.sinks.keyed.KeyedTable`;
a table without a key is appended to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def append_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    *,
    batch_size: int = 1000,
) -> None:
    """Append rows to a database table over JDBC."""
    props = {"batchsize": str(batch_size), **dict(properties or {})}
    rows.write.jdbc(url, table, mode="append", properties=props)


def with_defaults(rows: DataFrame, target: StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Rows shaped as ``target``: columns the rows do not carry, or carry as
    NULL, take the target's default (NULL when it declares none)."""
    defaults = dict(defaults or {})
    cols = []
    for f in target.fields:
        default = F.lit(defaults.get(f.name)).cast(f.dataType)
        if f.name in rows.columns:
            value = F.col(f.name).cast(f.dataType)
            cols.append((F.coalesce(value, default) if f.name in defaults else value).alias(f.name))
        else:
            cols.append(default.alias(f.name))
    return rows.select(*cols)


def insert_columns(spark: SparkSession, table: str, rows: DataFrame, defaults: Mapping[str, object] | None = None) -> None:
    """Insert rows that name only some of a catalog table's columns; the
    others take their defaults."""
    target = spark.table(table).schema
    with_defaults(rows, target, defaults).write.insertInto(table)


def insert_named(rows: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Append rows to a catalog table by an insert that names only these columns.

    The others take the defaults that the table declares.  A NULL given for a
    named column stays NULL."""
    names = ", ".join(f"`{name}`" for name in columns)
    rows.sparkSession.sql(f"INSERT INTO {table} ({names}) SELECT {names} FROM {{rows}}", rows=rows)
