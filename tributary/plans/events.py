"""Event enrichment: user events joined with the user dimension.

The keyed table holds each known user's latest event with the user's name
and age.  ``latest_known_events`` is the batch form of one step; the
streaming job applies it to every micro-batch and merges the result into the
table, so batch and stream give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.decode import accepted, decode_events, once_per_seq, rejected
from tributary.operators.lookup import ENRICHED_COLUMNS, dedupe_dimension, enrich_latest
from tributary.session import prepare_session
from tributary.sources.tables import read_table, read_topic


def latest_known_events(
    messages: DataFrame, users: DataFrame, keys: tuple[str, ...] = ("userID",)
) -> DataFrame:
    """Each known user's latest event (per ``keys``) with name and age, plus
    ``seq`` for merging with later batches."""
    return enrich_latest(accepted(decode_events(messages)), dedupe_dimension(users), keys)


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event of every user found in the user dimension, one row per user."""
    prepare_session(spark)
    messages = read_topic(spark, tables_dir, "event_messages")
    users = read_table(spark, tables_dir, "user_dim")
    return latest_known_events(messages, users).select(*ENRICHED_COLUMNS)


def enrich_events_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event of every known user for each day: keyed by user and day."""
    prepare_session(spark)
    messages = read_topic(spark, tables_dir, "event_messages")
    users = read_table(spark, tables_dir, "user_dim")
    return latest_known_events(messages, users, ("userID", "partitionDay")).select(*ENRICHED_COLUMNS)


def quarantine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event messages that enrichment sets aside, one per arrival, with the reason."""
    prepare_session(spark)
    messages = read_topic(spark, tables_dir, "event_messages")
    return once_per_seq(rejected(decode_events(messages)))


def dedupe_user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension reduced to one row per user id."""
    return dedupe_dimension(read_table(spark, tables_dir, "user_dim"))


LATEST_KNOWN_EVENT_PER_USER_SQL = """
WITH m AS (
  SELECT DISTINCT seq, value FROM event_messages
), p AS (
  SELECT seq, value,
         CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j
  FROM m
), f AS (
  SELECT seq,
         json_extract_string(j, '$.userID') AS userID,
         CASE WHEN json_type(j, '$.eventTime') = 'VARCHAR' THEN json_extract_string(j, '$.eventTime') END AS eventTime,
         json_extract_string(j, '$.eventType') AS eventType,
         json_type(j, '$.productID') AS pk,
         json_extract_string(j, '$.productID') AS pt,
         j
  FROM p
), d AS (
  SELECT *,
         CASE WHEN pk IN ('BIGINT', 'UBIGINT') OR (pk = 'VARCHAR' AND regexp_matches(pt, '^[+-]?[0-9]+$'))
              THEN TRY_CAST(pt AS INTEGER) END AS pid
  FROM f
), ok AS (
  SELECT seq, userID, eventTime, eventType, COALESCE(pid, 0) AS productID,
         CASE WHEN regexp_matches(eventTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,3})?$')
              THEN TRY_CAST(eventTime AS TIMESTAMP) END AS ts,
         substr(eventTime, 1, 10) AS partitionDay
  FROM d
  WHERE j IS NOT NULL AND eventTime IS NOT NULL AND length(eventTime) >= 10
    AND (pk IS NULL OR pk = 'NULL' OR pid IS NOT NULL)
), dim AS (
  SELECT userID, userName, userAge FROM user_dim WHERE userID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userID
                             ORDER BY userName DESC NULLS LAST, userAge DESC NULLS LAST) = 1
)
SELECT ok.userID, dim.userName, ok.eventTime, COALESCE(dim.userAge, 0) AS userAge,
       ok.productID, ok.ts, ok.eventType, ok.partitionDay
FROM ok JOIN dim ON ok.userID = dim.userID
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY ok.ts DESC NULLS LAST, ok.seq DESC) = 1
"""

LATEST_KNOWN_EVENT_PER_USER_SQL_BY_USER = LATEST_KNOWN_EVENT_PER_USER_SQL.replace("{keys}", "ok.userID")
LATEST_KNOWN_EVENT_PER_USER_AND_DAY_SQL = LATEST_KNOWN_EVENT_PER_USER_SQL.replace(
    "{keys}", "ok.userID, ok.partitionDay"
)

REJECTED_EVENTS_SQL = """
WITH m AS (
  SELECT DISTINCT seq, value FROM event_messages
), f AS (
  SELECT seq, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM m
), g AS (
  SELECT seq, value, is_obj,
         CASE WHEN is_obj AND json_type(value, '$.eventTime') = 'VARCHAR'
              THEN json_extract_string(value, '$.eventTime') END AS eventTime,
         CASE WHEN is_obj THEN json_type(value, '$.productID') END AS pk,
         CASE WHEN is_obj THEN json_extract_string(value, '$.productID') END AS pt
  FROM f
)
SELECT seq, value,
       CASE WHEN is_obj IS NOT TRUE THEN 'bad_json'
            WHEN eventTime IS NULL OR length(eventTime) < 10 THEN 'bad_time'
            WHEN pk IS NOT NULL AND pk <> 'NULL'
                 AND NOT ((pk IN ('BIGINT', 'UBIGINT') OR (pk = 'VARCHAR' AND regexp_matches(pt, '^[+-]?[0-9]+$')))
                          AND TRY_CAST(pt AS INTEGER) IS NOT NULL) THEN 'bad_product'
       END AS reason
FROM g
WHERE reason IS NOT NULL
"""

DEDUPED_USER_DIMENSION_SQL = """
SELECT userID, userName, userAge FROM user_dim WHERE userID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userID
                           ORDER BY userName DESC NULLS LAST, userAge DESC NULLS LAST) = 1
"""
