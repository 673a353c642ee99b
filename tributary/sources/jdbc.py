"""Tables read whole over JDBC: dimensions and rule sets kept in a database.

A lookup table is small configuration or a dimension, read in full on every
reload.  ``partition_column`` splits a large dimension into parallel range
reads."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    *,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read ``table`` whole.  Credentials and the driver class come in
    ``properties``; nothing is hard-coded."""
    props = dict(properties or {})
    if partition_column and bounds and partitions:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def jdbc_loader(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None, **options
) -> Callable[[], DataFrame]:
    """A loader for :class:`tributary.streaming.refresh.Refreshing`: each call
    reads the table again, so deletions in the database take effect."""

    def load() -> DataFrame:
        return jdbc_table(spark, url, table, properties, **options)

    return load
