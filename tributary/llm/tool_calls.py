"""Linking tool calls with their results in chat logs.

An assistant turn may hold JSON with ``tool_calls``, each with ``id``, ``name``
and ``arguments``.  A ``tool`` turn holds JSON with ``tool_call_id`` and
``content``.  An argument such as ``"$call_7"`` stands for the result of another
call, so calls depend on each other.
"""

from __future__ import annotations

import json
import math
import re
import warnings
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import map_arrow, map_texts, saved

CALLS = "STRUCT<tool_calls: ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>>"
CALLS_AT_ONCE = 100_000
RESULT = "STRUCT<tool_call_id: STRING, content: STRING>"
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}
# Words that only describe a schema.
NOTES = {"title", "description", "default", "examples", "$schema", "$id", "$comment", "deprecated", "format", "readOnly", "writeOnly"}
RULES = {"type", "enum", "const", "anyOf", "allOf", "required", "properties", "additionalProperties", "items", "minLength", "maxLength", "pattern", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "minItems", "maxItems"}


def unsupported_words(schema: object) -> set[str]:
    """The words of a JSON schema that :func:`schema_problem` can't check."""
    if not isinstance(schema, Mapping):
        return set()
    parts = [*schema.get("properties", {}).values(), *schema.get("anyOf", []), *schema.get("allOf", []), schema.get("items"), schema.get("additionalProperties")]
    return set(schema) - NOTES - RULES | {word for part in parts for word in unsupported_words(part)}


def is_type(value: object, name: str) -> bool:
    if name == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, TYPES[name]) and (name == "boolean" or not isinstance(value, bool))


def limit_problem(value: object, schema: Mapping) -> str | None:
    """The first limit on length, size or form that ``value`` breaks."""
    if isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
            return "wrong length"
        if "pattern" in schema and not re.search(schema["pattern"], value):
            return "wrong form"
    elif isinstance(value, list):
        if not schema.get("minItems", 0) <= len(value) <= schema.get("maxItems", len(value)):
            return "wrong length"
    elif isinstance(value, (int, float)) and not isinstance(value, bool):
        inside = schema.get("minimum", value) <= value <= schema.get("maximum", value)
        if not inside or value <= schema.get("exclusiveMinimum", -math.inf) or value >= schema.get("exclusiveMaximum", math.inf):
            return "out of range"
    return None


def schema_problem(value: object, schema: Mapping | bool, path: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Understands the words in ``RULES``; :func:`unsupported_words` names others.
    """
    if isinstance(schema, bool):
        return None if schema else f"{path}: unknown"
    expected = schema.get("type", [])
    expected = [expected] if isinstance(expected, str) else expected
    if expected and not any(is_type(value, name) for name in expected):
        return f"{path}: not {' or '.join(expected)}"
    # Compared as JSON, where 1 and true differ.
    allowed = [*schema.get("enum", []), *([schema["const"]] if "const" in schema else [])]
    if allowed and canonical(value) not in map(canonical, allowed):
        return f"{path}: not an allowed value"
    if problem := limit_problem(value, schema):
        return f"{path}: {problem}"
    if "anyOf" in schema and all(schema_problem(value, choice, path) for choice in schema["anyOf"]):
        return f"{path}: fits no choice"
    for part in schema.get("allOf", []):
        if problem := schema_problem(value, part, path):
            return problem
    if isinstance(value, dict):
        own, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if problem := schema_problem(value[name], own.get(name, others), f"{path}.{name}"):
                return problem
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (schema_problem(x, schema["items"], f"{path}[{i}]") for i, x in enumerate(value))), None)
    return None


def read_json(text: str) -> object:
    """``text`` as a JSON value; NaN and infinite numbers, which JSON lacks, raise ValueError."""

    def finite(number: str) -> float:
        if not math.isfinite(float(number)):
            raise ValueError(f"{number} is not JSON")
        return float(number)

    return json.loads(text, parse_constant=finite, parse_float=finite)


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, the same for equal values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def settle(rows: list[dict]) -> list[dict]:
    """``rows`` with the depth of every call that waits for no call outside them.

    A row has the calls it still waits for and its least depth, ``base``.
    """
    at = {(row["conversation"], row["call_id"]): row for row in rows}
    users: dict[tuple, list[dict]] = {}
    for row in rows:
        row["waiting"] = set(row["waiting"])
        for used in row["waiting"]:
            if (row["conversation"], used) in at:
                users.setdefault((row["conversation"], used), []).append(row)
    ready = [row for row in rows if not row["waiting"]]
    while ready:
        row = ready.pop()
        row["depth"] = row["base"]
        for user in users.get((row["conversation"], row["call_id"]), []):
            user["waiting"].remove(row["call_id"])
            user["base"] = max(user["base"], row["depth"] + 1)
            if not user["waiting"]:
                ready.append(user)
    return rows


def settle_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """:func:`settle` over slices of at least ``size`` neighbouring calls."""
    schema = pa.schema([("conversation", pa.string()), ("turn", pa.int64()), ("call_id", pa.string()), ("waiting", pa.list_(pa.string())), ("base", pa.int32()), ("depth", pa.int32())])
    rows: list[dict] = []
    for batch in batches:
        rows += batch.to_pylist()
        if len(rows) >= size:
            yield pa.RecordBatch.from_pylist([row | {"waiting": list(row["waiting"])} for row in settle(rows)], schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist([row | {"waiting": list(row["waiting"])} for row in settle(rows)], schema)


def depths(calls: DataFrame, calls_at_once: int = CALLS_AT_ONCE) -> DataFrame:
    """Each call's ``depth``: 0, or one more than the deepest call it uses.

    Calls in a circle, and calls that use one of those, get no depth.

    Calls are laid out by conversation and turn, so those that use each other
    mostly lie in one slice, which is settled at once.  Each further round
    passes the depths found on to other slices.  A long conversation spreads
    over several slices.
    """
    key = ["conversation", "call_id"]
    uses = calls.select(*key, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"')))).alias("used"))
    known = calls.select("conversation", F.col("call_id").alias("used"))
    waiting = uses.join(known, ["conversation", "used"]).groupBy(*key).agg(F.collect_list("used").alias("waiting"))
    left = calls.select(*key, F.col("turn").cast("long").alias("turn")).join(waiting, key, "left")
    left = left.select("conversation", "turn", "call_id", F.coalesce("waiting", F.array().cast("array<string>")).alias("waiting"), F.lit(0).alias("base"))
    found = []
    while True:
        laid = left.repartitionByRange("conversation", "turn", "call_id").sortWithinPartitions("conversation", "turn", "call_id")
        settled = saved(map_arrow(laid, lambda batches: settle_slices(batches, calls_at_once), "conversation STRING, turn BIGINT, call_id STRING, waiting ARRAY<STRING>, base INT, depth INT"), "call_depths")
        ready, open_calls = settled.where("depth IS NOT NULL").select(*key, "depth"), settled.where("depth IS NULL")
        found.append(ready)
        if open_calls.isEmpty() or ready.isEmpty():
            return reduce(DataFrame.union, found)
        asked = open_calls.select("conversation", "turn", "call_id", "base", F.explode("waiting").alias("used"))
        told = asked.join(ready.select("conversation", F.col("call_id").alias("used"), "depth"), ["conversation", "used"], "left")
        left = told.groupBy("conversation", "turn", "call_id").agg(
            F.collect_list(F.when(F.col("depth").isNull(), F.col("used"))).alias("waiting"),
            F.greatest(F.max("base"), F.max(F.col("depth") + 1)).alias("base"),
        )


def link_tool_calls(turns: DataFrame, schemas: Mapping[str, Mapping], conversation_column: str = "conv_id") -> DataFrame:
    """One row per tool call of ``turns`` (conversation, ``turn``, ``role``, ``text``).

    Returns the conversation, ``call_id``, ``turn``, ``result_turn``, ``depth``
    (calls sorted by depth and turn never come before one they use; null for
    calls in a circle), ``problem`` and ``message``: the call and its result as
    canonical JSON.  ``problem`` is null for a call that is right; else it
    names an unknown tool, what its arguments break in the tool's schema, a
    circle, or a missing result.

    Of calls or results with the same id in one conversation the first turn
    counts.  Turns with null or broken JSON hold no calls; rows without a
    conversation or an id are left out.  Other columns are ignored.  A warning
    names the words of ``schemas`` that are not checked.
    """
    for name, schema in schemas.items():
        if words := unsupported_words(schema):
            warnings.warn(f"schema of {name}: {', '.join(sorted(words))} not checked", stacklevel=2)
    kind = turns.schema[conversation_column].dataType.simpleString()
    own = turns.select(F.col(conversation_column).alias("conversation"), "turn", "role", "text").where("conversation IS NOT NULL")
    calls = own.where("role = 'assistant'").select("conversation", "turn", F.explode(F.from_json("text", CALLS)["tool_calls"]).alias("call"))
    calls = calls.where("call.id IS NOT NULL").groupBy("conversation", F.col("call.id").alias("call_id")).agg(F.min(F.struct("turn", "call.name", "call.arguments")).alias("call"))
    calls = saved(calls.select("conversation", "call_id", "call.*"), "tool_calls")
    results = own.where("role = 'tool'").select("conversation", "turn", F.from_json("text", RESULT).alias("result")).where("result.tool_call_id IS NOT NULL")
    results = results.groupBy("conversation", F.col("result.tool_call_id").alias("call_id")).agg(F.min(F.struct(F.col("turn").alias("result_turn"), "result.content")).alias("result"))
    linked = calls.join(results.select("conversation", "call_id", "result.*"), ["conversation", "call_id"], "left").join(depths(calls.withColumn("conversation", F.col("conversation").cast("string"))).withColumn("conversation", F.col("conversation").cast(kind)), ["conversation", "call_id"], "left")

    def write(part: pa.RecordBatch) -> pa.RecordBatch:
        problems, messages = [], []
        for row in part.to_pylist():
            try:
                arguments = read_json(row["arguments"] or "{}")
                problem = schema_problem(arguments, schemas[row["name"]]) if row["name"] in schemas else "unknown tool"
            except (ValueError, RecursionError):
                arguments, problem = row["arguments"], "arguments: not JSON"
            if problem is None:
                problem = "circular" if row["depth"] is None else "no result" if row["result_turn"] is None else None
            problems.append(problem)
            messages.append(canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}))
        columns = [part.column(name) for name in ("conversation", "call_id", "turn", "result_turn", "depth")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(problems, pa.string()), pa.array(messages, pa.string())], [conversation_column, "call_id", "turn", "result_turn", "depth", "problem", "message"])

    ordered = linked.select("conversation", "call_id", F.col("turn").cast("long").alias("turn"), F.col("result_turn").cast("long").alias("result_turn"), "depth", "name", "arguments", "content")
    return map_texts(ordered, write, f"`{conversation_column}` {kind}, call_id STRING, turn BIGINT, result_turn BIGINT, depth INT, problem STRING, message STRING")
