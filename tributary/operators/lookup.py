"""Dimension lookups: enriching events with user attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.latest import latest_per_key

ENRICHED_COLUMNS = [
    "userID",
    "userName",
    "eventTime",
    "userAge",
    "productID",
    "ts",
    "eventType",
    "partitionDay",
]


def dedupe_dimension(users: DataFrame) -> DataFrame:
    """One row per non-null ``userID`` so that a lookup never multiplies events.

    For a repeated id the row with the greatest userName, then the greatest
    userAge, wins (NULLs lowest); equal rows collapse into one.
    """
    return latest_per_key(
        users.select("userID", "userName", "userAge").filter(F.col("userID").isNotNull()),
        ["userID"],
        ["userName", "userAge"],
    )


def enrich_latest(events: DataFrame, users: DataFrame, keys: tuple[str, ...] = ("userID",)) -> DataFrame:
    """Each known user's latest event (per ``keys``), with name and age.

    The latest event has the greatest ts (NULL lowest), then the greatest
    seq; eventType and productID settle ties between rows that share both.

    ``events`` are accepted, decoded events; ``users`` is a deduplicated
    dimension.  Events are reduced to one per key *before* the join, so a user
    with a large share of all events costs one row in the join, and the join
    input shrinks to the number of keys.  Spark broadcasts the dimension when
    its measured size is under the broadcast threshold and otherwise plans a
    shuffle join; adaptive execution re-plans from the real sizes.
    """
    latest = latest_per_key(
        events.filter(F.col("userID").isNotNull()).select(
            "userID", "eventTime", "eventType", "productID", "ts", "partitionDay", "seq"
        ),
        list(keys),
        ["ts", "seq", "eventType", "productID"],
    )
    return latest.join(users, "userID", "inner").select(
        "userID",
        "userName",
        "eventTime",
        F.coalesce(F.col("userAge"), F.lit(0)).alias("userAge"),
        "productID",
        "ts",
        "eventType",
        "partitionDay",
        "seq",
    )
