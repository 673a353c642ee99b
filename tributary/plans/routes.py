"""Envelope routing: messages addressed to many target tables by long rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.decode import once_per_seq, rejected
from tributary.operators.routing import (
    collect_rules,
    group_rules,
    route_envelopes,
    routed_rows,
    typed_target,
    validate_route_rules,
)
from tributary.session import prepare_session
from tributary.sources.tables import read_table, read_topic


def _routed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[dict]]:
    prepare_session(spark)
    rules = collect_rules(read_table(spark, tables_dir, "route_rules"))
    envelopes = read_topic(spark, tables_dir, "envelopes")
    return route_envelopes(envelopes, rules), rules


def route_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every routed value: ``seq, targetTable, targetField, value``."""
    routed, _ = _routed(spark, tables_dir)
    return once_per_seq(routed_rows(routed), "targetField")


def quarantine_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes that routing sets aside, one per arrival, with the reason."""
    routed, _ = _routed(spark, tables_dir)
    return once_per_seq(rejected(routed))


def route_target(table: str):
    """The typed rows routed to one target table, as a job over a tables folder."""

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        routed, rules = _routed(spark, tables_dir)
        return once_per_seq(typed_target(routed, rules, table))

    run.__name__ = f"route_{table}_table"
    run.__doc__ = f"Accepted envelopes for target '{table}' as a typed table, one row per message."
    return run


def route_people_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted envelopes for target 'people' as a typed table."""
    return route_target("people")(spark, tables_dir)


def route_payments_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted envelopes for target 'payments' as a typed table."""
    return route_target("payments")(spark, tables_dir)


def route_devices_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted envelopes for target 'devices' as a typed table."""
    return route_target("devices")(spark, tables_dir)


def route_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted envelopes for target 'audit' as a typed table.  Fields whose
    names are unsafe as columns are left out; a message giving them a value
    is rejected."""
    return route_target("audit")(spark, tables_dir)


def check_route_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing rules that cannot be used safely, with the problem."""
    return validate_route_rules(read_table(spark, tables_dir, "route_rules"))


def route_rule_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing rules grouped into one list per target table."""
    return group_rules(read_table(spark, tables_dir, "route_rules"))


# Routing stated in SQL over envelopes and route_rules (DuckDB).
# Rule rows are exploded per envelope; a message is accepted when no check fails.
_ROUTING_SQL = """
WITH m AS (
  SELECT DISTINCT seq, value FROM envelopes
), p AS (
  SELECT seq, value,
         CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j
  FROM m
), e AS (
  SELECT seq, value, j,
         CASE WHEN json_type(j, '$.table') = 'VARCHAR' THEN json_extract_string(j, '$.table') END AS tbl,
         json_type(j, '$.data') AS data_k,
         json_extract(j, '$.data') AS data
  FROM p
), known AS (SELECT DISTINCT targetTable FROM route_rules WHERE targetTable IS NOT NULL),
v AS (
  SELECT e.seq, r.id, r.targetTable, r.targetField, upper(r.targetType) AS tt,
         json_type(e.data, '$."' || replace(r.sourceField, '"', '\\"') || '"') AS k,
         json_extract_string(e.data, '$."' || replace(r.sourceField, '"', '\\"') || '"') AS t
  FROM e JOIN route_rules r ON r.targetTable = e.tbl
  WHERE e.data_k = 'OBJECT' AND r.sourceField IS NOT NULL
), present AS (
  SELECT *,
         CASE WHEN tt IN ('INTEGER', 'LONG') THEN
           CASE WHEN k IN ('BIGINT', 'UBIGINT') OR (k = 'VARCHAR' AND regexp_matches(t, '^[+-]?[0-9]+$'))
                THEN CASE WHEN tt = 'INTEGER' THEN CAST(TRY_CAST(t AS INTEGER) AS VARCHAR)
                          ELSE CAST(TRY_CAST(t AS BIGINT) AS VARCHAR) END END
         ELSE t END AS out_value,
         NOT (regexp_matches(coalesce(targetTable, ''), '^[A-Za-z0-9_]+$')
              AND regexp_matches(coalesce(targetField, ''), '^[A-Za-z0-9_]+$')) AS bad_rule
  FROM v WHERE k IS NOT NULL AND k <> 'NULL'
), agg AS (
  SELECT seq, bool_or(bad_rule) AS any_bad_rule,
         bool_or(tt IN ('INTEGER', 'LONG') AND out_value IS NULL) AS any_failed,
         count(*) AS n_values
  FROM present GROUP BY seq
), dup AS (
  SELECT seq, max(n) > 1 AS any_dup FROM (
    SELECT seq, targetField, count(*) AS n FROM present GROUP BY seq, targetField
  ) GROUP BY seq
), checked AS (
  SELECT e.seq, e.value,
         CASE WHEN e.j IS NULL THEN 'bad_json'
              WHEN e.tbl IS NULL OR e.tbl NOT IN (SELECT targetTable FROM known) THEN 'unknown_table'
              WHEN e.data_k IS NULL OR e.data_k <> 'OBJECT' THEN 'no_data'
              WHEN agg.any_bad_rule THEN 'invalid_rule'
              WHEN dup.any_dup THEN 'duplicate_field'
              WHEN agg.any_failed THEN 'bad_conversion'
              WHEN agg.n_values IS NULL THEN 'no_value'
         END AS reason
  FROM e LEFT JOIN agg ON e.seq = agg.seq LEFT JOIN dup ON e.seq = dup.seq
)
"""

ROUTED_VALUES_SQL = _ROUTING_SQL + """
SELECT present.seq, present.targetTable, present.targetField, present.out_value AS value
FROM present JOIN checked ON present.seq = checked.seq
WHERE checked.reason IS NULL
"""

REJECTED_ENVELOPES_SQL = _ROUTING_SQL + """
SELECT seq, value, reason FROM checked WHERE reason IS NOT NULL
"""

ROUTED_PEOPLE_SQL = _ROUTING_SQL + """
SELECT j.seq,
       CAST(max(CASE WHEN p.targetField = 'person_id' THEN p.out_value END) AS BIGINT) AS person_id,
       max(CASE WHEN p.targetField = 'full_name' THEN p.out_value END) AS full_name,
       CAST(max(CASE WHEN p.targetField = 'years' THEN p.out_value END) AS INTEGER) AS years,
       max(CASE WHEN p.targetField = 'city' THEN p.out_value END) AS city
FROM checked j JOIN e ON e.seq = j.seq LEFT JOIN present p ON p.seq = j.seq
WHERE j.reason IS NULL AND e.tbl = 'people'
GROUP BY j.seq
"""

ROUTED_PAYMENTS_SQL = _ROUTING_SQL + """
SELECT j.seq,
       max(CASE WHEN p.targetField = 'amount' THEN p.out_value END) AS amount,
       CAST(max(CASE WHEN p.targetField = 'payer_id' THEN p.out_value END) AS BIGINT) AS payer_id,
       max(CASE WHEN p.targetField = 'currency' THEN p.out_value END) AS currency,
       max(CASE WHEN p.targetField = 'paid_on' THEN p.out_value END) AS paid_on
FROM checked j JOIN e ON e.seq = j.seq LEFT JOIN present p ON p.seq = j.seq
WHERE j.reason IS NULL AND e.tbl = 'payments'
GROUP BY j.seq
"""

ROUTED_DEVICES_SQL = _ROUTING_SQL + """
SELECT j.seq,
       max(CASE WHEN p.targetField = 'device_id' THEN p.out_value END) AS device_id,
       CAST(max(CASE WHEN p.targetField = 'owner_id' THEN p.out_value END) AS BIGINT) AS owner_id,
       max(CASE WHEN p.targetField = 'active' THEN p.out_value END) AS active,
       CAST(max(CASE WHEN p.targetField = 'battery' THEN p.out_value END) AS INTEGER) AS battery,
       max(CASE WHEN p.targetField = 'model' THEN p.out_value END) AS model
FROM checked j JOIN e ON e.seq = j.seq LEFT JOIN present p ON p.seq = j.seq
WHERE j.reason IS NULL AND e.tbl = 'devices'
GROUP BY j.seq
"""

ROUTED_AUDIT_SQL = _ROUTING_SQL + """
SELECT j.seq,
       max(CASE WHEN p.targetField = 'actor' THEN p.out_value END) AS actor
FROM checked j JOIN e ON e.seq = j.seq LEFT JOIN present p ON p.seq = j.seq
WHERE j.reason IS NULL AND e.tbl = 'audit'
GROUP BY j.seq
"""

ROUTE_RULE_PROBLEMS_SQL = """
SELECT id, targetTable, targetField, problem FROM (
  SELECT id, targetTable, targetField, 'bad_name' AS problem FROM route_rules
  WHERE targetTable IS NULL OR targetField IS NULL
     OR NOT regexp_matches(targetTable, '^[A-Za-z0-9_]+$')
     OR NOT regexp_matches(targetField, '^[A-Za-z0-9_]+$')
  UNION ALL
  SELECT id, targetTable, targetField, 'bad_source' FROM route_rules
  WHERE sourceField IS NULL OR sourceField = ''
  UNION ALL
  SELECT id, targetTable, targetField, 'duplicate_field' FROM route_rules
  WHERE targetTable IS NOT NULL AND targetField IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY targetTable, targetField) > 1
  UNION ALL
  SELECT id, targetTable, targetField, 'unknown_type' FROM route_rules
  WHERE targetType IS NULL OR upper(targetType) NOT IN
    ('JSONOBJECT', 'JSONARRAY', 'STRING', 'LONG', 'INTEGER', 'DOUBLE', 'DATE', 'BOOLEAN', 'FLOAT', 'NUMBER')
)
"""

RULES_PER_TARGET_TABLE_SQL = """
SELECT targetTable,
       list(struct_pack(id := id, targetField := targetField, targetType := targetType,
                        sourceField := sourceField, sourceType := sourceType) ORDER BY id) AS rules,
       CAST(count(*) AS INTEGER) AS n_rules
FROM route_rules WHERE targetTable IS NOT NULL
GROUP BY targetTable
"""
