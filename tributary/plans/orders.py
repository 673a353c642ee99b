"""Order ingestion: order messages into a keyed order table.

The version of an order is the time prefix of its own id, so every message of
one order ties on version and the later arrival wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import accepted, decode_orders, once_per_seq, rejected
from tributary.operators.latest import latest_per_key
from tributary.session import prepare_session
from tributary.sources.tables import read_topic

ORDER_COLUMNS = [
    "orderId",
    "userId",
    "orderTime",
    "ip",
    "orderMoney",
    "orderStatus",
    "ts",
    "partition_day",
]


def latest_orders(messages: DataFrame) -> DataFrame:
    """One row per orderId: greatest ts, ties to the greater seq; plus ``seq``."""
    rows = accepted(decode_orders(messages)).select(*ORDER_COLUMNS, "seq")
    return latest_per_key(rows, ["orderId"], ["ts", "seq"])


def ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed order table over every order message, read from the earliest."""
    prepare_session(spark)
    return latest_orders(read_topic(spark, tables_dir, "order_messages")).select(*ORDER_COLUMNS)


def preview_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded order message with its version and day, not merged."""
    prepare_session(spark)
    decoded = decode_orders(read_topic(spark, tables_dir, "order_messages"))
    shown = decoded.filter(F.col("reason").isNull() | (F.col("reason") == "no_key"))
    return once_per_seq(shown.select("seq", *ORDER_COLUMNS))


def quarantine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages that ingestion skips, one per arrival, with the reason."""
    prepare_session(spark)
    messages = read_topic(spark, tables_dir, "order_messages")
    return once_per_seq(rejected(decode_orders(messages)))


ORDER_FIELDS_SQL = """
WITH m AS (
  SELECT DISTINCT seq, value FROM order_messages
), p AS (
  SELECT seq, value,
         CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j
  FROM m
), f AS (
  SELECT seq, value, j,
         CASE WHEN json_type(j, '$.orderId') <> 'NULL' THEN json_extract_string(j, '$.orderId') END AS orderId,
         CASE WHEN json_type(j, '$.userId') <> 'NULL' THEN json_extract_string(j, '$.userId') END AS userId,
         CASE WHEN json_type(j, '$.orderTime') <> 'NULL' THEN json_extract_string(j, '$.orderTime') END AS orderTime,
         CASE WHEN json_type(j, '$.ip') <> 'NULL' THEN json_extract_string(j, '$.ip') END AS ip,
         CASE WHEN json_type(j, '$.orderMoney') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(j, '$.orderMoney') AS DOUBLE)
              WHEN json_type(j, '$.orderMoney') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(j, '$.orderMoney'),
                                      '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(json_extract_string(j, '$.orderMoney') AS DOUBLE) END AS orderMoney,
         CASE WHEN json_type(j, '$.orderStatus') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(j, '$.orderStatus') = 'VARCHAR'
                       AND regexp_matches(json_extract_string(j, '$.orderStatus'), '^[+-]?[0-9]+$'))
              THEN TRY_CAST(json_extract_string(j, '$.orderStatus') AS INTEGER) END AS orderStatus
  FROM p
), d AS (
  SELECT seq, value, j, orderId, userId, orderTime, ip, orderMoney, orderStatus,
         substr(orderId, 1, 17) AS ts, substr(orderTime, 1, 10) AS partition_day,
         CASE WHEN j IS NULL THEN 'bad_json' WHEN orderId IS NULL THEN 'no_key' END AS reason
  FROM f
)
"""

LATEST_ORDER_SQL = ORDER_FIELDS_SQL + """
SELECT orderId, userId, orderTime, ip, orderMoney, orderStatus, ts, partition_day
FROM d WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY ts DESC NULLS LAST, seq DESC) = 1
"""

DECODED_ORDER_MESSAGES_SQL = ORDER_FIELDS_SQL + """
SELECT seq, orderId, userId, orderTime, ip, orderMoney, orderStatus, ts, partition_day
FROM d WHERE j IS NOT NULL
"""

SKIPPED_ORDERS_SQL = ORDER_FIELDS_SQL + """
SELECT seq, value, reason FROM d WHERE reason IS NOT NULL
"""

ORDER_TOTALS_SQL = ORDER_FIELDS_SQL + """, latest AS (
  SELECT * FROM d WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY seq DESC) = 1
)
SELECT partition_day, orderStatus, count(*) AS orders,
       coalesce(sum(orderMoney) FILTER (orderMoney > 0), 0) AS money_in,
       coalesce(sum(orderMoney) FILTER (orderMoney < 0), 0) AS money_out
FROM latest GROUP BY ALL
"""
