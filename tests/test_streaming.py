"""Streaming jobs: stop and resume, start positions and lookup reloads.

Topics are written to a temporary folder in parts to play their arrival."""

import pytest
from pyspark.sql import functions as F

from tributary.plans import events, orders, routes
from tributary.sources.tables import read_table, read_topic
from tributary.streaming.jobs import EnrichEvents, IngestOrders, NormalizeUsers, RouteTables
from tributary.streaming.refresh import Refreshing


class Clock:
    def __init__(self):
        self.now = 0.0

    def __call__(self):
        return self.now


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def arrive(df, topic, low, high):
    df.filter((F.col("seq") > low) & (F.col("seq") <= high)).write.mode("append").parquet(topic)


def test_enrichment_resumes_and_equals_batch(spark, sf, work):
    messages = read_topic(spark, sf, "event_messages")
    bounds = messages.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0] - 1, bounds[1]
    third = (hi - lo) // 3
    topic = f"{work}/topic"

    def users_of():
        return read_table(spark, sf, "user_dim")

    arrive(messages, topic, lo, lo + third)
    EnrichEvents(spark, topic, users_of, f"{work}/job", table_name=None).run_available()
    arrive(messages, topic, lo + third, lo + 2 * third)
    arrive(messages, topic, lo + 2 * third, hi)
    # A new process resumes from the same checkpoint.
    job = EnrichEvents(spark, topic, users_of, f"{work}/job", table_name=None).run_available()
    expected = events.latest_known_events(messages, read_table(spark, sf, "user_dim")).drop("seq")
    assert rows(job.table.read()) == rows(expected)
    assert job.quarantine.read().count() == events.quarantine_events(spark, sf).count()


def test_orders_from_latest_take_only_new_messages(spark, sf, work):
    messages = read_topic(spark, sf, "order_messages")
    cut = messages.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    topic = f"{work}/topic"
    arrive(messages, topic, -1, cut)
    job = IngestOrders(spark, topic, f"{work}/job", start_at_latest=True)
    job.run_available()
    assert job.table.read().count() == 0
    arrive(messages, topic, cut, 1 << 62)
    job = IngestOrders(spark, topic, f"{work}/job", start_at_latest=True).run_available()
    later = messages.filter(F.col("seq") > cut)
    assert rows(job.table.read()) == rows(orders.latest_orders(later).drop("seq"))


def test_dimension_reload_drops_removed_users(spark, sf, work):
    messages = read_topic(spark, sf, "event_messages")
    hi = messages.agg(F.max("seq")).first()[0]
    cut = hi // 2
    topic = f"{work}/topic"
    full = read_table(spark, sf, "user_dim")
    current = {"users": full}
    clock = Clock()
    arrive(messages, topic, -1, cut)
    job = EnrichEvents(spark, topic, lambda: current["users"], f"{work}/job", clock=clock, table_name=None)
    job.run_available()
    before = {r["userID"]: r for r in job.table.read().collect()}
    # Every user disappears from the dimension; after the reload no new event matches.
    current["users"] = full.limit(0)
    clock.now += 3600
    arrive(messages, topic, cut, hi)
    job.run_available()
    after = {r["userID"]: r for r in job.table.read().collect()}
    assert job.users.loads == 2
    assert after == before


def test_failed_reload_keeps_last_good_value():
    clock = Clock()
    values = iter([1, RuntimeError("source down"), 3])

    def load():
        v = next(values)
        if isinstance(v, Exception):
            raise v
        return v

    r = Refreshing(load, 10, clock=clock)
    clock.now = 11
    assert r.get() == 1 and r.failures == 1
    assert r.get() == 3


def test_rule_reload_without_restart(spark, sf, work):
    messages = read_topic(spark, sf, "user_messages")
    hi = messages.agg(F.max("seq")).first()[0]
    topic = f"{work}/topic"
    rules = read_table(spark, sf, "layout_rules")
    current = {"rules": rules}
    clock = Clock()
    arrive(messages, topic, -1, hi // 2)
    job = NormalizeUsers(spark, topic, lambda: current["rules"], f"{work}/job", clock=clock, table_name=None)
    job.run_available()
    current["rules"] = rules.limit(0)
    clock.now += 120
    arrive(messages, topic, hi // 2, hi)
    job.run_available()
    table = job.table.read()
    later = messages.filter(F.col("seq") > hi // 2).dropDuplicates(["seq"])
    valid = later.filter(F.col("value").rlike(r"^\s*\{")).count()
    placeholders = table.filter(F.col("userId").startswith("user_err")).count()
    assert job.rule_loads == 2
    # With no rules every later object message becomes a placeholder.
    assert placeholders >= valid - later.filter(F.expr("try_parse_json(value) is null")).count()


def test_routing_job_equals_batch(spark, sf, work):
    job = RouteTables(
        spark, f"{sf}/envelopes.parquet", lambda: read_table(spark, sf, "route_rules"), f"{work}/job"
    ).run_available()
    assert rows(job.routed.read()) == rows(routes.route_tables(spark, sf))
    people = job.target("people").read()
    assert rows(people) == rows(routes.route_people_table(spark, sf))


def test_failure_mid_batch_then_resume(spark, sf, work, monkeypatch):
    """A job that dies after writing its quarantine but before its table
    replays the batch on restart and ends with the same rows as one clean run."""
    from tributary.sinks.keyed import KeyedTable

    topic = f"{sf}/order_messages.parquet"
    original = KeyedTable.upsert
    calls = {"n": 0}

    def failing(self, rows, batch_id):
        calls["n"] += 1
        if calls["n"] == 1:
            original(self, rows, batch_id)
            raise RuntimeError("executor lost")
        return original(self, rows, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", failing)
    with pytest.raises(Exception):
        IngestOrders(spark, topic, f"{work}/job").run_available()
    monkeypatch.setattr(KeyedTable, "upsert", original)
    job = IngestOrders(spark, topic, f"{work}/job").run_available()
    expected = orders.latest_orders(read_topic(spark, sf, "order_messages")).drop("seq")
    assert rows(job.table.read()) == rows(expected)
    assert job.quarantine.read().count() == orders.quarantine_orders(spark, sf).count()


def test_compacting_job_equals_batch(spark, sf, work):
    messages = read_topic(spark, sf, "order_messages")
    hi = messages.agg(F.max("seq")).first()[0]
    topic = f"{work}/topic"
    arrive(messages, topic, -1, hi // 2)
    IngestOrders(spark, topic, f"{work}/job", compact_every=1).run_available()
    arrive(messages, topic, hi // 2, hi)
    job = IngestOrders(spark, topic, f"{work}/job", compact_every=1).run_available()
    assert job.table.compacted_upto() == 1
    assert rows(job.table.read()) == rows(orders.latest_orders(messages).drop("seq"))


def test_continuous_run_with_timed_reload(spark, sf, work):
    """A job started with its processing-time trigger picks up files as they
    land and reloads its dimension on the real clock."""
    messages = read_topic(spark, sf, "event_messages")
    hi = messages.agg(F.max("seq")).first()[0]
    topic = f"{work}/topic"
    arrive(messages, topic, -1, hi // 2)
    job = EnrichEvents(
        spark, topic, lambda: read_table(spark, sf, "user_dim"), f"{work}/job", reload_seconds=0.5, table_name=None
    )
    query = job.start({"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        arrive(messages, topic, hi // 2, hi)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.users.loads >= 2
    expected = events.latest_known_events(messages, read_table(spark, sf, "user_dim")).drop("seq")
    assert rows(job.table.read()) == rows(expected)
