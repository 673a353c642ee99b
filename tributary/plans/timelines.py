"""Users through time: their history, and orders with the user as of the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import parse_timestamp
from tributary.operators.latest import latest_per_key
from tributary.operators.timeline import nearest_known
from tributary.plans.orders import ORDER_FIELDS_SQL, latest_orders
from tributary.session import prepare_session
from tributary.sources.tables import read_table, read_topic

USER_FIELDS = ["name", "address", "age", "sex"]
WIDE_ORDER_COLUMNS = ["orderId", "userId", "orderTime", "orderMoney", "orderStatus", "order_ts", "user_ts", "name", "address", "age"]


def dated_versions(changes: DataFrame) -> DataFrame:
    """The change rows with a time, one per user and time: the latest commit counts."""
    rows = changes.where("userId IS NOT NULL AND ts IS NOT NULL").select("userId", "ts", "commit_seq", *USER_FIELDS)
    return latest_per_key(rows, ["userId", "ts"], ["commit_seq"])


def user_versions(changes: DataFrame) -> DataFrame:
    """Each user's versions with the time span in which they held.

    A row that repeats the values before it opens no version.  Spans have no
    gaps and don't overlap, and the last one is open.
    """
    state = dated_versions(changes).withColumn("state", F.struct(*USER_FIELDS))
    followed = nearest_known(state, "userId", ["ts"], "state", "before")
    opened = followed.where("before IS NULL OR NOT (state <=> before)").select("userId", F.col("ts").alias("valid_from"), "commit_seq", *USER_FIELDS)
    closed = nearest_known(opened, "userId", ["valid_from"], "valid_from", "valid_to", later=True)
    return closed.select("userId", "valid_from", "valid_to", "commit_seq", *USER_FIELDS)


def orders_as_of(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` with ``order_ts`` and the user's time, name, address and age at that time.

    Orders and user versions are merged into one time line per user, so no
    order meets more than one version.  An order without a user, a time or an
    earlier version keeps nulls.
    """
    timed = orders.withColumn("order_ts", parse_timestamp("orderTime"))
    known = F.struct(F.col("ts").alias("user_ts"), "name", "address", "age")
    versions = dated_versions(changes).select("userId", "ts", F.lit(0).alias("place"), F.lit("").alias("id"), known.alias("user"), F.lit(None).cast(timed.schema).alias("order"))
    asked = timed.select("userId", F.col("order_ts").alias("ts"), F.lit(1).alias("place"), F.col("orderId").alias("id"), F.lit(None).cast(versions.schema["user"].dataType).alias("user"), F.struct(*timed.columns).alias("order"))
    placed = F.col("userId").isNotNull() & F.col("ts").isNotNull()
    found = nearest_known(versions.union(asked.where(placed)), "userId", ["ts", "place", "id"], "user", "version").where("place = 1")
    alone = asked.where(~placed).withColumn("version", F.col("user"))
    return found.union(alone).select("order.*", "version.*")


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every user in the change log."""
    return user_versions(read_table(spark, tables_dir, "user_changes"))


def wide_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its user as of the order, in batch."""
    prepare_session(spark)
    orders = latest_orders(read_topic(spark, tables_dir, "order_messages"))
    return orders_as_of(orders, read_table(spark, tables_dir, "user_changes")).select(*WIDE_ORDER_COLUMNS)


USER_HISTORY_SQL = """
WITH dated AS (
  SELECT * FROM user_changes WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userId, ts ORDER BY commit_seq DESC) = 1
), followed AS (
  SELECT *, row_number() OVER w AS n, lag(name) OVER w AS name0, lag(address) OVER w AS address0,
         lag(age) OVER w AS age0, lag(sex) OVER w AS sex0
  FROM dated WINDOW w AS (PARTITION BY userId ORDER BY ts)
)
SELECT userId, ts AS valid_from, lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS valid_to, commit_seq, name, address, age, sex
FROM followed
WHERE n = 1 OR name IS DISTINCT FROM name0 OR address IS DISTINCT FROM address0 OR age IS DISTINCT FROM age0 OR sex IS DISTINCT FROM sex0
"""

WIDE_ORDERS_SQL = ORDER_FIELDS_SQL + """, latest AS (
  SELECT orderId, userId, orderTime, orderMoney, orderStatus,
         CASE WHEN regexp_full_match(orderTime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,3})?') THEN TRY_CAST(orderTime AS TIMESTAMP) END AS order_ts
  FROM d WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY seq DESC) = 1
), versions AS (
  SELECT * FROM user_changes WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userId, ts ORDER BY commit_seq DESC) = 1
)
SELECT o.orderId, o.userId, o.orderTime, o.orderMoney, o.orderStatus, o.order_ts, v.ts AS user_ts, v.name, v.address, v.age
FROM latest o ASOF LEFT JOIN versions v ON o.userId = v.userId AND o.order_ts >= v.ts
"""
