"""Which fields the messages of each topic hold, of which types and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import prepare_session
from tributary.sources.tables import read_topic

TOPICS = ["event_messages", "user_messages", "envelopes", "order_messages", "profile_messages"]
TYPE_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def field_types(text: str | None) -> set[tuple[str, str]]:
    """The JSON Pointer and the type of every field of a JSON object, at any depth.

    Text that isn't a JSON object has none.  Numbers are told apart by how
    they are written, so their values aren't needed.  Fields within arrays
    aren't listed."""
    try:
        value = json.loads(text or "", parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(value, dict):
        return set()
    found, waiting = set(), [("", value)]
    while waiting:
        path, value = waiting.pop()
        if path:
            found.add((path, TYPE_NAMES[type(value)]))
        if isinstance(value, dict):
            # Half a surrogate pair, which JSON can escape, is no valid text.
            names = {name: name.encode("utf-8", "replace").decode().replace("~", "~0").replace("/", "~1") for name in value}
            waiting += [(f"{path}/{names[name]}", inner) for name, inner in value.items()]
    return found


def topic_fields(messages: DataFrame) -> DataFrame:
    """One row per path and type: the number of messages, the first and the last.

    Repeated deliveries (rows with an equal ``seq``) count once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
        for batch in batches:
            fields = [[{"path": path, "type": name} for path, name in field_types(text)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fields, kind)], ["seq", "fields"])

    found = messages.select("seq", "value").mapInArrow(read, "seq BIGINT, fields ARRAY<STRUCT<path: STRING, type: STRING>>")
    # After this, only a partial count of each path and type crosses a shuffle.
    once = found.where(F.size("fields") > 0).dropDuplicates(["seq"]).select("seq", F.explode("fields").alias("field")).select("seq", "field.*")
    return once.groupBy("path", "type").agg(F.count("*").alias("messages"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def topic_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of all topics."""
    prepare_session(spark)
    topics = [topic_fields(read_topic(spark, tables_dir, topic)).select(F.lit(topic).alias("topic"), "*") for topic in TOPICS]
    return reduce(DataFrame.unionByName, topics)


TOPIC_FIELDS_SQL = """
WITH RECURSIVE messages AS ({messages}), fields AS (
  SELECT topic, seq, '' AS path, CAST(value AS JSON) AS j FROM messages WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
  UNION ALL
  SELECT topic, seq, path || '/' || name AS path, json_extract(j, '/' || name) AS j
  FROM (SELECT *, replace(replace(unnest(json_keys(j)), '~', '~0'), '/', '~1') AS name FROM fields WHERE json_type(j) = 'OBJECT')
), typed AS (
  SELECT topic, seq, path, CASE json_type(j)
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    ELSE CASE WHEN regexp_matches(CAST(j AS VARCHAR), '[.eE]') THEN 'number' ELSE 'integer' END END AS type
  FROM fields WHERE path <> ''
)
SELECT topic, path, type, count(DISTINCT seq) AS messages, min(seq) AS first_seq, max(seq) AS last_seq FROM typed GROUP BY ALL
""".replace("{messages}", " UNION ALL ".join(f"SELECT DISTINCT '{topic}' AS topic, seq, value FROM {topic}" for topic in TOPICS))
