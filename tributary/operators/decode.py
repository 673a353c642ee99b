"""Decoding of raw topic messages ``(seq BIGINT, value STRING)``.

Each decoder returns every message with its typed fields and a ``reason``
column: NULL for an accepted message, otherwise why it is set aside.  A bad
message never fails a job; callers split the frame into the keyed table's
input and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions import (
    as_text,
    day_prefix,
    field,
    is_missing,
    lenient_double,
    with_parsed,
    parse_timestamp,
    strict_int,
    text_only,
    version_prefix,
)

MESSAGE_SCHEMA = "seq BIGINT, value STRING"


def decode_events(messages: DataFrame) -> DataFrame:
    """Strict decoding of user events ``{userID, eventTime, eventType, productID}``.

    Reasons, first match wins: ``bad_json`` (not a JSON object), ``bad_time``
    (eventTime missing, not text, or under 10 characters), ``bad_product``
    (productID present and not an integer or integer text within INT range).
    An absent or null productID is 0.
    """
    parsed = with_parsed(messages, "value")
    obj = F.col("_obj")
    event_time = text_only(field(obj, "eventTime"))
    product = field(obj, "productID")
    product_id = strict_int(product, 32)
    reason = (
        F.when(obj.isNull(), "bad_json")
        .when(event_time.isNull() | (F.char_length(event_time) < 10), "bad_time")
        .when(~is_missing(product) & product_id.isNull(), "bad_product")
    )
    return parsed.select(
        "seq",
        "value",
        reason.alias("reason"),
        as_text(field(obj, "userID")).alias("userID"),
        event_time.alias("eventTime"),
        as_text(field(obj, "eventType")).alias("eventType"),
        F.coalesce(product_id, F.lit(0)).alias("productID"),
        parse_timestamp(event_time).alias("ts"),
        day_prefix(event_time).alias("partitionDay"),
    )


def decode_orders(messages: DataFrame) -> DataFrame:
    """Lenient decoding of orders ``{orderId, userId, orderTime, ip, orderMoney,
    orderStatus}``.

    Only ``bad_json`` and ``no_key`` (orderId absent or null) set a message
    aside; a field that does not convert is NULL.  ``ts`` is the 17-character
    time prefix of the order id and ``partition_day`` the day of orderTime.
    """
    parsed = with_parsed(messages, "value")
    obj = F.col("_obj")
    order_id = as_text(field(obj, "orderId"))
    order_time = as_text(field(obj, "orderTime"))
    reason = F.when(obj.isNull(), "bad_json").when(order_id.isNull(), "no_key")
    return parsed.select(
        "seq",
        "value",
        reason.alias("reason"),
        order_id.alias("orderId"),
        as_text(field(obj, "userId")).alias("userId"),
        order_time.alias("orderTime"),
        as_text(field(obj, "ip")).alias("ip"),
        lenient_double(field(obj, "orderMoney")).alias("orderMoney"),
        strict_int(field(obj, "orderStatus"), 32).alias("orderStatus"),
        version_prefix(order_id).alias("ts"),
        day_prefix(order_time).alias("partition_day"),
    )


def decode_profiles(messages: DataFrame) -> DataFrame:
    """Lenient decoding of user profiles ``{userId, name, createTime, address,
    age, sex}``.

    Only ``bad_json`` and ``no_key`` (userId absent or null) set a message
    aside; age or sex that do not convert are NULL.
    """
    parsed = with_parsed(messages, "value")
    obj = F.col("_obj")
    user_id = as_text(field(obj, "userId"))
    create_time = as_text(field(obj, "createTime"))
    reason = F.when(obj.isNull(), "bad_json").when(user_id.isNull(), "no_key")
    return parsed.select(
        "seq",
        "value",
        reason.alias("reason"),
        user_id.alias("userId"),
        as_text(field(obj, "name")).alias("name"),
        create_time.alias("createTime"),
        as_text(field(obj, "address")).alias("address"),
        strict_int(field(obj, "age"), 32).alias("age"),
        strict_int(field(obj, "sex"), 32).alias("sex"),
        parse_timestamp(create_time).alias("ts"),
        day_prefix(create_time).alias("partition_day"),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages a decoder accepted, without the raw text and reason."""
    return decoded.filter(F.col("reason").isNull()).drop("value", "reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Messages a decoder set aside: ``seq, value, reason``."""
    return decoded.filter(F.col("reason").isNotNull()).select("seq", "value", "reason")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per arrival number: a repeated delivery is an exact copy."""
    return messages.dropDuplicates(["seq"])


def once_per_seq(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop the rows a repeated delivery produced.

    A repeated delivery is an exact copy, and decoding is deterministic, so
    its rows equal the first delivery's.  Deduplicating the (usually few)
    decoded rows shuffles far less than deduplicating raw message text."""
    return rows.dropDuplicates(["seq", *keys])
