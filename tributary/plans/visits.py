"""Site visits into a warehouse table whose missing columns take declared defaults."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tributary.session import new_work_dir
from tributary.sinks.warehouse import insert_named

VISIT_TABLE = "siteid INT, citycode SMALLINT DEFAULT 1, username STRING, pv BIGINT DEFAULT 0"
GIVEN = ["siteid", "username", "pv"]

LOADED_VISITS_SQL = "SELECT siteid, CAST(1 AS SMALLINT) AS citycode, username, pv FROM site_visits"


def load_visits(visits: DataFrame, table: str, location: str) -> DataFrame:
    """Append visits to the warehouse table ``table``, which is made if it isn't there.

    ``location`` is where a new table keeps its files.  Each run appends."""
    spark = visits.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({VISIT_TABLE}) USING parquet LOCATION '{location}'")
    insert_named(visits, table, GIVEN)
    return spark.table(table)


def load_site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All site visits in a new warehouse table."""
    visits = spark.read.parquet(f"{tables_dir}/site_visits.parquet")
    return load_visits(visits, f"site_visits_{uuid.uuid4().hex}", new_work_dir(spark, "site_visits"))
