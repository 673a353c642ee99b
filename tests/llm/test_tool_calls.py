"""Tool calls linked with their results.  The chat turns are made up for these tests."""

import json
import random

import pytest

from tributary.llm.tool_calls import depths, link_tool_calls, schema_problem, settle

SCHEMAS = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}, "y": {}}, "additionalProperties": False}}


def call(key, name="add", arguments='{"x": 1}'):
    return json.dumps({"tool_calls": [{"id": key, "name": name, "arguments": arguments}]})


def result(key, content="2"):
    return json.dumps({"tool_call_id": key, "content": content})


def test_calls_are_linked_ordered_and_checked(spark):
    rows = [
        (1, 1, "assistant", call("a")), (1, 2, "tool", result("a")),
        (1, 3, "assistant", call("b", arguments='{"y": "$a", "x": 2}')), (1, 4, "tool", result("b")),
        (1, 5, "assistant", call("c", arguments='{"x": "no"}')), (1, 6, "assistant", call("d", name="unknown")), (1, 7, "assistant", call("e")),
        (2, 1, "assistant", call("a", arguments='{"x": 1, "y": "$b"}')), (2, 2, "assistant", call("b", arguments='{"x": 1, "y": "$a"}')),
        (2, 3, "assistant", "plain text"), (None, 1, "assistant", call("a")), (3, None, None, None),
    ]
    found = {(row.conv_id, row.call_id): row for row in link_tool_calls(spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"), SCHEMAS).collect()}
    assert {key: row.problem for key, row in found.items()} == {
        (1, "a"): None, (1, "b"): None, (1, "c"): "arguments.x: not integer", (1, "d"): "unknown tool", (1, "e"): "no result", (2, "a"): "circular", (2, "b"): "circular",
    }
    assert (found[1, "a"].depth, found[1, "b"].depth, found[2, "a"].depth) == (0, 1, None)
    assert found[1, "b"].message == '{"arguments":{"x":2,"y":"$a"},"id":"b","name":"add","result":"2"}'


def test_long_chains_are_ordered(spark):
    # Call i uses call i - 1, and every tenth also the first; ids don't follow the turns.
    chain = [(7, i, "assistant", call(f"{i * 37 % 101}", arguments=json.dumps({"x": 1, "y": [f"${(i - 1) * 37 % 101}"] * (i > 0) + ["$0"] * (i % 10 == 1)}))) for i in range(100)]
    rows = link_tool_calls(spark.createDataFrame(chain, "conv_id INT, turn INT, role STRING, text STRING"), SCHEMAS).collect()
    assert {row.turn: row.depth for row in rows} == {i: i for i in range(100)}


def test_chains_may_cross_slices(spark):
    # b uses a and c uses both, in slices of one batch each; d and e use each other.
    calls = spark.createDataFrame([("v", 3, "c", '["$a", "$b"]'), ("v", 2, "b", '["$a"]'), ("v", 1, "a", None), ("v", 4, "d", '["$e"]'), ("v", 5, "e", '["$d"]')], "conversation STRING, turn INT, call_id STRING, arguments STRING")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        assert {row.call_id: row.depth for row in depths(calls, calls_at_once=1).collect()} == {"a": 0, "b": 1, "c": 2}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_settle_equals_a_plain_search():
    draw = random.Random(5)
    for _ in range(200):
        uses = {f"{i}": {f"{draw.randrange(8)}" for _ in range(draw.randrange(3))} for i in range(8)}

        def depth(key, above=()):
            if key in above:
                return None
            below = [depth(used, (*above, key)) for used in uses[key]]
            return None if None in below else max((d + 1 for d in below), default=0)

        rows = settle([{"conversation": "c", "call_id": key, "waiting": list(used), "base": 0, "depth": None} for key, used in uses.items()])
        assert {row["call_id"]: row["depth"] for row in rows} == {key: depth(key) for key in uses}


@pytest.mark.parametrize("value, schema, problem", [
    (None, {"type": ["string", "null"]}, None),
    (3, {"type": ["string", "null"]}, "arguments: not string or null"),
    (3.0, {"type": "integer"}, None),
    (True, {"type": "number"}, "arguments: not number"),
    (1, {"enum": [True]}, "arguments: not an allowed value"),
    ("a", {"minLength": 2}, "arguments: wrong length"),
    ([1, "a"], {"items": {"anyOf": [{"type": "integer"}, {"minLength": 2, "type": "string"}]}}, "arguments[1]: fits no choice"),
    ({"a": 5}, {"additionalProperties": {"maximum": 4}}, "arguments.a: out of range"),
    ({"a": 5}, {"allOf": [{"required": ["b"]}]}, "arguments.b: missing"),
    ("x1", {"pattern": "^[a-z]+$"}, "arguments: wrong form"),
])
def test_schema_words(value, schema, problem):
    assert schema_problem(value, schema) == problem


def test_unknown_schema_words_and_numbers_that_are_not_json(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", call("a", arguments='{"x": NaN}'))], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    with pytest.warns(UserWarning, match="schema of add: oneOf not checked"):
        row = link_tool_calls(rows, {"add": {"properties": {"x": {"oneOf": []}}}}).first()
    assert row.problem == "arguments: not JSON"
    assert json.loads(row.message)["arguments"] == '{"x": NaN}'
