"""Edge cases of decoding, enrichment and the dimension lookup.

All messages here are made up for the tests."""

import json

from topic_rows import messages

from tributary.operators.decode import accepted, decode_events, decode_orders, decode_profiles, rejected
from tributary.operators.lookup import dedupe_dimension
from tributary.plans.events import latest_known_events


def users(spark, rows):
    return spark.createDataFrame(rows, "userID STRING, userName STRING, userAge INT")


def reasons(df):
    return {r["seq"]: r["reason"] for r in rejected(df).collect()}


def event(**fields):
    """A made-up event message; a field given as ``...`` is left out."""
    event = {"userID": "user_12", "eventTime": "2024-02-29 23:59:58.5", "eventType": "share"} | fields
    return json.dumps({name: value for name, value in event.items() if value is not ...})


def test_event_reasons(spark):
    cases = [
        # message, reason, product of an accepted event
        (event(), None, 0),
        (event(productID=None), None, 0),
        (event(productID=-7), None, -7),
        (event(productID="0042"), None, 42),
        (event(eventTime="2024-02-29"), None, 0),
        (event(productID="four"), "bad_product", None),
        (event(productID=4.0), "bad_product", None),
        (event(productID=2**31), "bad_product", None),
        (event(eventTime="2024-2-29"), "bad_time", None),
        (event(eventTime=...), "bad_time", None),
        (event(eventTime=1709251198), "bad_time", None),
        (event(eventTime=None, productID="four"), "bad_time", None),
        (event()[:-1], "bad_json", None),
        ('["share"]', "bad_json", None),
        ("", "bad_json", None),
        (None, "bad_json", None),
    ]
    decoded = decode_events(messages(spark, [(i, message) for i, (message, _, _) in enumerate(cases)]))
    assert reasons(decoded) == {i: reason for i, (_, reason, _) in enumerate(cases) if reason}
    products = {r["seq"]: r["productID"] for r in accepted(decoded).collect()}
    assert products == {i: product for i, (_, reason, product) in enumerate(cases) if not reason}


def test_dimension_dedupe_and_null_keys(spark):
    dim = users(
        spark,
        [("user_1", "b", 20), ("user_1", "a", 30), ("user_1", "b", None), (None, "z", 1), ("user_2", None, None)],
    )
    got = {r["userID"]: (r["userName"], r["userAge"]) for r in dedupe_dimension(dim).collect()}
    assert got == {"user_1": ("b", 20), "user_2": (None, None)}


def test_enrichment_edges(spark):
    rows = [
        (1, '{"userID":"user_3","eventTime":"2024-01-01 10:00:00","eventType":"browse"}'),
        (2, '{"userID":"user_3","eventTime":"2024-01-02 09:00:00","eventType":"click","productID":4}'),
        (3, '{"userID":"user_9","eventTime":"2024-01-02 09:00:00","eventType":"click"}'),
        (4, '{"userID":"USER_3","eventTime":"2024-01-03 09:00:00"}'),
        (5, '{"userID":"user_4","eventTime":"2024-01-03 09:00:00","eventType":"buy"}'),
        (6, '{"userID":"user_4","eventTime":"2024-01-03 09:00:00","eventType":"fav"}'),
        (6, '{"userID":"user_4","eventTime":"2024-01-03 09:00:00","eventType":"fav"}'),
    ]
    dim = users(spark, [("user_3", "Lee", None), ("user_3", "Lee", None), ("user_4", "Kim", 40)])
    got = {r["userID"]: r for r in latest_known_events(messages(spark, rows), dim).collect()}
    assert set(got) == {"user_3", "user_4"}
    assert got["user_3"]["eventType"] == "click"
    assert got["user_3"]["partitionDay"] == "2024-01-02"
    assert got["user_3"]["userAge"] == 0
    assert got["user_3"]["productID"] == 4
    assert got["user_4"]["eventType"] == "fav"


def test_orders_are_lenient(spark):
    # Made-up orders: text as numbers, short ids, and fields that don't convert.
    rows = [
        (0, {"orderId": "20240229235958007" + "5" * 10, "orderTime": "2024-03-01", "orderMoney": "1e2", "orderStatus": 3}),
        (1, {"orderId": "2024", "orderTime": "late", "orderMoney": "ten", "orderStatus": "new"}),
        (2, {"orderId": None, "orderMoney": 5}),
        (3, {}),
        (4, 7),
    ]
    decoded = decode_orders(messages(spark, [(seq, json.dumps(order)) for seq, order in rows]))
    assert reasons(decoded) == {2: "no_key", 3: "no_key", 4: "bad_json"}
    got = {r["seq"]: [r[f] for f in ("ts", "partition_day", "orderMoney", "orderStatus")] for r in accepted(decoded).collect()}
    assert got == {0: ["20240229235958007", "2024-03-01", 100.0, 3], 1: ["2024", "late", None, None]}


def test_profiles_are_lenient(spark):
    rows = [
        (1, '{"userId":"u1","createTime":"2024-01-01","age":"abc","sex":null}'),
        (2, '{"name":"x"}'),
        (3, "not json"),
    ]
    decoded = decode_profiles(messages(spark, rows))
    assert reasons(decoded) == {2: "no_key", 3: "bad_json"}
    row = accepted(decoded).first()
    assert row["age"] is None and row["sex"] is None and row["ts"] is None
    assert row["partition_day"] == "2024-01-01"
