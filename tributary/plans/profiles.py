"""Profile ingestion: user profile messages into a keyed user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.decode import accepted, decode_profiles, once_per_seq, rejected
from tributary.operators.latest import latest_per_key
from tributary.session import prepare_session
from tributary.sources.tables import read_topic

PROFILE_COLUMNS = [
    "userId",
    "name",
    "createTime",
    "address",
    "age",
    "sex",
    "ts",
    "partition_day",
]


def latest_profiles(messages: DataFrame) -> DataFrame:
    """One row per userId: greatest ts (NULL lowest), ties to greater seq; plus ``seq``."""
    rows = accepted(decode_profiles(messages)).select(*PROFILE_COLUMNS, "seq")
    return latest_per_key(rows, ["userId"], ["ts", "seq"])


def ingest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed profile table over every profile message."""
    prepare_session(spark)
    return latest_profiles(read_topic(spark, tables_dir, "profile_messages")).select(*PROFILE_COLUMNS)


def quarantine_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile messages that ingestion skips, one per arrival, with the reason."""
    prepare_session(spark)
    messages = read_topic(spark, tables_dir, "profile_messages")
    return once_per_seq(rejected(decode_profiles(messages)))


PROFILE_FIELDS_SQL = """
WITH m AS (
  SELECT DISTINCT seq, value FROM profile_messages
), p AS (
  SELECT seq, value,
         CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j
  FROM m
), f AS (
  SELECT seq, value, j,
         CASE WHEN json_type(j, '$.userId') <> 'NULL' THEN json_extract_string(j, '$.userId') END AS userId,
         CASE WHEN json_type(j, '$.name') <> 'NULL' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.createTime') <> 'NULL' THEN json_extract_string(j, '$.createTime') END AS createTime,
         CASE WHEN json_type(j, '$.address') <> 'NULL' THEN json_extract_string(j, '$.address') END AS address,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(j, '$.age') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.age'), '^[+-]?[0-9]+$'))
              THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age,
         CASE WHEN json_type(j, '$.sex') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(j, '$.sex') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.sex'), '^[+-]?[0-9]+$'))
              THEN TRY_CAST(json_extract_string(j, '$.sex') AS INTEGER) END AS sex
  FROM p
), d AS (
  SELECT *,
         CASE WHEN regexp_matches(createTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,3})?$')
              THEN TRY_CAST(createTime AS TIMESTAMP) END AS ts,
         substr(createTime, 1, 10) AS partition_day,
         CASE WHEN j IS NULL THEN 'bad_json' WHEN userId IS NULL THEN 'no_key' END AS reason
  FROM f
)
"""

LATEST_PROFILE_SQL = PROFILE_FIELDS_SQL + """
SELECT userId, name, createTime, address, age, sex, ts, partition_day
FROM d WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, seq DESC) = 1
"""

SKIPPED_PROFILES_SQL = PROFILE_FIELDS_SQL + """
SELECT seq, value, reason FROM d WHERE reason IS NOT NULL
"""
