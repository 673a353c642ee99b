"""Visits of users: how long they last, what is looked at and what is bought."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import accepted, decode_events
from tributary.operators.sessions import group_visits
from tributary.plans.events import REJECTED_EVENTS_SQL
from tributary.session import new_work_dir, prepare_session
from tributary.sinks.keyed import SEQ, KeyedTable
from tributary.sources.streams import topic_stream
from tributary.sources.tables import table_path
from tributary.streaming.jobs import COMPACT_EVERY, StreamJob, compact_when_due

GAP = datetime.timedelta(minutes=30)
EVENT_SCHEMA = "seq BIGINT, userID STRING, ts TIMESTAMP_NTZ, productID INT, bought BOOLEAN"


class FollowVisits(StreamJob):
    """Keep each event of a topic once, and group them into visits when read.

    A late event is stored like any other, so the next read extends or joins
    the visits that it touches.  Replayed batches and repeated deliveries
    replace their own rows.
    """

    def __init__(self, spark: SparkSession, topic_path: str | Mapping[str, str], work_dir: str, *, gap: datetime.timedelta = GAP, max_files_per_trigger: int | None = None) -> None:
        super().__init__(spark, work_dir)
        self.topic_path = topic_path
        self.gap = gap
        self.max_files_per_trigger = max_files_per_trigger
        self.events = KeyedTable(spark, f"{self.work}/events", EVENT_SCHEMA, ["seq"], [])

    def source(self) -> DataFrame:
        return topic_stream(self.spark, self.topic_path, max_files_per_trigger=self.max_files_per_trigger)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        events = accepted(decode_events(batch)).where("userID IS NOT NULL AND ts IS NOT NULL")
        bought = F.coalesce(F.lower("eventType") == "buy", F.lit(False)).alias("bought")
        self.events.upsert(events.select("seq", "userID", "ts", "productID", bought, F.col("seq").alias(SEQ)), batch_id)
        compact_when_due(self.events, batch_id, COMPACT_EVERY)

    def read(self) -> DataFrame:
        """All visits, one row each."""
        return group_visits(self.events.read(), self.gap)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit of every user in the event messages."""
    prepare_session(spark)
    return FollowVisits(spark, table_path(tables_dir, "event_messages"), new_work_dir(spark, "user_sessions")).run_available().read()


USER_SESSIONS_SQL = f"""
WITH rejected AS ({REJECTED_EVENTS_SQL}), m AS (
  SELECT DISTINCT seq, CASE WHEN json_valid(value) THEN value END AS j FROM event_messages
  WHERE seq NOT IN (SELECT seq FROM rejected)
), f AS (
  SELECT seq, json_extract_string(j, '$.userID') AS userID, json_extract_string(j, '$.eventTime') AS t,
         TRY_CAST(json_extract_string(j, '$.productID') AS INTEGER) AS product,
         COALESCE(lower(json_extract_string(j, '$.eventType')) = 'buy', false) AS buy
  FROM m
), e AS (
  SELECT *, CASE WHEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,3}})?$')
                 THEN TRY_CAST(t AS TIMESTAMP) END AS ts
  FROM f
), o AS (
  SELECT *, COALESCE(ts > lag(ts) OVER (PARTITION BY userID ORDER BY ts, seq) + INTERVAL 30 MINUTE, false) AS opens
  FROM e WHERE userID IS NOT NULL AND ts IS NOT NULL
), v AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY userID ORDER BY ts, seq) AS visit FROM o
)
SELECT userID, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(DISTINCT NULLIF(product, 0)) AS products, bool_or(buy) AS bought
FROM v GROUP BY userID, visit
"""
