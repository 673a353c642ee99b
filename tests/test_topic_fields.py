"""Types of message fields, and products that share users, on small rows."""

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.plans.products import related
from tributary.plans.schemas import field_types, topic_fields


def test_types_are_told_by_spelling():
    text = '{"a.b":1,"c/d~":{"e":1.0,"":-3e2},"l":[{"x":1}],"s":"1","n":null,"t":true,"A":99999999999999999999,"r":1,"r":"x"}'
    assert field_types(text) == {
        ("/a.b", "integer"), ("/c~1d~0", "object"), ("/c~1d~0/e", "number"), ("/c~1d~0/", "number"), ("/l", "array"), ("/s", "string"),
        ("/n", "null"), ("/t", "boolean"), ("/A", "integer"), ("/r", "string"),
    }
    assert field_types('{"\\ud800":1}') == {("/?", "integer")}
    for text in (None, "", "{}", "[1]", '"a"', "{", '{"a":1} x', '{"a":NaN}', "[" * 100_000):
        assert field_types(text) == set()


def test_repeated_deliveries_count_once(spark):
    rows = spark.createDataFrame([(2, '{"a":1}'), (2, '{"a":1}'), (5, '{"a":7}'), (4, '{"a":"x"}'), (1, None)], "seq BIGINT, value STRING")
    assert sorted(map(tuple, topic_fields(rows).collect())) == [("/a", "integer", 2, 2, 5), ("/a", "string", 1, 4, 4)]


@settings(max_examples=8, deadline=None)
@given(st.sets(st.tuples(st.sampled_from("abcd"), st.integers(1, 9)), max_size=30))
def test_related_products_equal_a_plain_count(spark, uses):
    users = {p: {u for u, q in uses if q == p} for _, p in uses}
    want = []
    for p in users:
        found = [(-len(users[p] & users[q]) / len(users[p] | users[q]), -len(users[p] & users[q]), q) for q in users if q != p and len(users[p] & users[q]) > 1]
        want += [(p, i + 1, q, -common, -share) for i, (share, common, q) in enumerate(sorted(found)[:3])]
    assert all(a != b for a, b in combinations(want, 2))
    got = related(spark.createDataFrame(sorted(uses), "userID STRING, productID INT"), 3)
    assert sorted(map(tuple, got.collect())) == sorted(want)
