"""User histories and as-of lookups, against a plain walk through each user's rows."""

import datetime as dt
import random

from tributary.plans.timelines import orders_as_of, user_versions

START = dt.datetime(2024, 1, 1)
CHANGES = "commit_seq BIGINT, userId STRING, name STRING, address STRING, age INT, sex INT, ts TIMESTAMP_NTZ"


def made_up_changes(rng, count):
    """One user holds most rows; times repeat, and late rows come in any order."""
    rows = {}
    for commit in range(count):
        user = "u1" if rng.random() < 0.7 else f"u{rng.randrange(2, 9)}"
        ts = None if rng.random() < 0.05 else START + dt.timedelta(hours=rng.randrange(24 * 12))
        rows[commit, user] = (commit, user, rng.choice(["a", "b", None]), rng.choice(["x", None]), rng.choice([1, None]), 1, ts)
    return list(rows.values())


def dated(rows):
    best = {}
    for row in sorted(r for r in rows if r[6] is not None):
        best[row[1], row[6]] = row
    return sorted(best.values(), key=lambda r: (r[1], r[6]))


def test_history_has_no_gaps_and_no_equal_neighbours(spark):
    rows = made_up_changes(random.Random(1), 900)
    want = []
    for row in dated(rows):
        if want and want[-1][0] == row[1]:
            if want[-1][4:] == row[2:6]:
                continue
            want[-1] = (*want[-1][:2], row[6], *want[-1][3:])
        want.append((row[1], row[6], None, row[0], *row[2:6]))
    got = user_versions(spark.createDataFrame(rows, CHANGES)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_each_order_meets_the_version_of_its_time(spark):
    rng = random.Random(2)
    rows = made_up_changes(rng, 500)
    orders = []
    for i in range(300):
        user = rng.choice(["u1", "u1", "u2", "u3", "unknown", None])
        time = rng.choice([None, "2024-01-05", *(str(START + dt.timedelta(hours=rng.randrange(-5, 24 * 14))) for _ in range(20))])
        orders.append((f"o{i}", user, time))
    want = []
    for order, user, time in orders:
        at = dt.datetime.fromisoformat(time) if time and len(time) > 10 else None
        before = [r for r in dated(rows) if at is not None and r[1] == user and r[6] <= at]
        want.append((order, before[-1][6], *before[-1][2:5]) if before else (order, None, None, None, None))
    frame = spark.createDataFrame(orders, "orderId STRING, userId STRING, orderTime STRING")
    got = orders_as_of(frame, spark.createDataFrame(rows, CHANGES)).select("orderId", "user_ts", "name", "address", "age").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], CHANGES)
    assert user_versions(none).collect() == []
    assert orders_as_of(spark.createDataFrame([("o", "u", "2024-01-01 00:00:00")], "orderId STRING, userId STRING, orderTime STRING"), none).count() == 1
