"""Physical plans: lookups are broadcast by size, reductions combine map-side,
and no Python function runs per row."""

import pytest

from tributary.plans import events, orders, routes


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize(
    "job", [events.enrich_events, routes.route_tables, orders.ingest_orders]
)
def test_no_python_per_row(spark, sf, job):
    text = plan_text(job(spark, sf))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_dimension_is_broadcast_and_events_reduced_first(spark, sf):
    df = events.enrich_events(spark, sf)
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "partial_max_by" in text


def test_routing_is_map_only(spark, sf):
    df = routes.route_people_table(spark, sf)
    text = plan_text(df)
    # One shuffle only: dropping repeated deliveries; the rules are compiled in.
    assert text.count("Exchange") <= 2
    assert "Join" not in text


def test_bucketed_dimension_is_not_shuffled_again(spark, sf, tmp_path):
    from tributary.operators.decode import accepted, decode_events
    from tributary.operators.lookup import dedupe_dimension, enrich_latest
    from tributary.streaming.refresh import snapshot_loader

    load = snapshot_loader(
        spark, lambda: dedupe_dimension(spark.read.parquet(f"{sf}/user_dim.parquet")), str(tmp_path), bucket_by="userID"
    )
    snapshot = load()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = accepted(decode_events(spark.read.parquet(f"{sf}/event_messages.parquet")))
        joined = enrich_latest(events, snapshot)
        text = plan_text(joined)
        assert "SortMergeJoin" in text
        # Events are shuffled once by user (for the reduction and the join);
        # the bucketed snapshot is read in place.
        assert text.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
