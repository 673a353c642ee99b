"""One record per user from everything that the sources say about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import accepted, decode_profiles
from tributary.operators.layouts import normalize_layouts, usable_layouts
from tributary.plans.profiles import PROFILE_FIELDS_SQL
from tributary.plans.replicas import documents_as_rows
from tributary.plans.users import USER_FIELDS_SQL
from tributary.session import prepare_session
from tributary.sources.tables import read_table, read_topic

FIELDS = ["name", "address", "age", "sex"]


def combine_records(records: DataFrame) -> DataFrame:
    """One row per ``userId``, each field from the newest record that has it.

    ``records`` hold the fields, ``ts``, ``source`` (a small number, greater
    for sources that win ties) and ``seq``.  NULL and empty text are no values.
    The aggregate combines before the shuffle, so a user with a large share of
    the records costs one row per task.
    """
    age = F.struct("ts", "source", "seq")  # NULL ranks lowest

    def newest(name: str):
        return F.max_by(name, F.when(F.col(name).cast("string") != "", age)).alias(name)

    # Each source sets a bit of its own.
    sources = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("source")))).cast("int")
    return records.groupBy("userId").agg(*map(newest, FIELDS), F.max("ts").alias("last_ts"), sources.alias("sources"))


def unify_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user known from user messages, profile messages or the search index."""
    prepare_session(spark)
    layouts = usable_layouts(read_table(spark, tables_dir, "layout_rules"))
    users = accepted(normalize_layouts(read_topic(spark, tables_dir, "user_messages"), layouts)).where("NOT placeholder")
    profiles = accepted(decode_profiles(read_topic(spark, tables_dir, "profile_messages")))
    documents = documents_as_rows(read_table(spark, tables_dir, "index_docs")).withColumn("seq", F.lit(0).cast("long"))
    parts = [documents, profiles, users.withColumn("sex", F.col("given_sex"))]
    records = [part.select("userId", *FIELDS, "ts", F.lit(rank).alias("source"), "seq") for rank, part in enumerate(parts)]
    return combine_records(records[0].union(records[1]).union(records[2]))


_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?$"


def _integer(name: str) -> str:
    return f"""CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.{name}') = 'VARCHAR'
         AND regexp_matches(json_extract_string(j, '$.{name}'), '^[+-]?[0-9]+$')) THEN TRY_CAST(json_extract_string(j, '$.{name}') AS INTEGER) END"""


def _text(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END"


def _newest(name: str) -> str:
    return f"""(SELECT {name} FROM records r WHERE r.userId = u.userId AND CAST({name} AS VARCHAR) <> ''
     ORDER BY ts DESC NULLS LAST, source DESC, seq DESC LIMIT 1) AS {name}"""


UNIFIED_USERS_SQL = f"""
WITH users AS ({USER_FIELDS_SQL} SELECT * FROM reasons WHERE reason IS NULL AND cat IS NOT NULL),
profiles AS ({PROFILE_FIELDS_SQL} SELECT * FROM d WHERE reason IS NULL),
docs AS (
  SELECT doc_id, CASE WHEN json_valid(doc) THEN (CASE WHEN json_type(doc) = 'OBJECT' THEN doc END) END AS j FROM index_docs
), records AS (
  SELECT userId, name, address, age, sex, 2 AS source, seq,
         CASE WHEN regexp_matches(createTime, '{_TIME}') THEN TRY_CAST(createTime AS TIMESTAMP) END AS ts FROM users
  UNION ALL SELECT userId, name, address, age, sex, 1, seq, ts FROM profiles
  UNION ALL SELECT doc_id, {_text("name")}, {_text("address")}, {_integer("age")}, {_integer("sex")}, 0, 0,
         CASE WHEN regexp_matches({_text("ts")}, '{_TIME}') THEN TRY_CAST({_text("ts")} AS TIMESTAMP) END FROM docs
), u AS (
  SELECT userId, max(ts) AS last_ts, CAST(count(DISTINCT source) AS INTEGER) AS sources FROM records GROUP BY userId
)
SELECT userId, {", ".join(map(_newest, FIELDS))}, last_ts, sources FROM u
"""
