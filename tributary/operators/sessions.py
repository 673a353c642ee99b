"""Grouping a user's events into visits separated by pauses."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pieces(previous_end: Column, start: Column, gap: datetime.timedelta, rows: Window) -> Column:
    """Numbers rows in order; the number grows where a pause exceeds ``gap``."""
    opens = F.when(start > previous_end + F.lit(gap), 1).otherwise(0)
    return F.sum(opens).over(rows)


def group_visits(events: DataFrame, gap: datetime.timedelta) -> DataFrame:
    """One row per visit of distinct events ``userID, ts, productID, bought``.

    An event at most ``gap`` after the one before belongs to the same visit.
    Events are grouped within each user's days first, and then the pieces of
    days are joined, so a user with a large share of all events is spread over
    many tasks.
    """
    day = Window.partitionBy("userID", "day").orderBy("ts")
    dated = events.withColumn("day", F.to_date("ts")).withColumn("before", F.lag("ts").over(day))
    pieces = (
        dated.withColumn("piece", _pieces(F.col("before"), F.col("ts"), gap, day))
        .groupBy("userID", "day", "piece")
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.count("*").alias("events"),
            F.collect_set(F.nullif("productID", F.lit(0))).alias("products"),
            F.max("bought").alias("bought"),
        )
    )
    user = Window.partitionBy("userID").orderBy("start")
    joined = pieces.withColumn("before", F.lag("end").over(user))
    return (
        joined.withColumn("visit", _pieces(F.col("before"), F.col("start"), gap, user))
        .groupBy("userID", "visit")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("events").alias("events"),
            F.size(F.array_distinct(F.flatten(F.collect_list("products")))).cast("long").alias("products"),
            F.max("bought").alias("bought"),
        )
        .drop("visit")
    )
