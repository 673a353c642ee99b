"""Keyed tables: batch cuts, replays, late rows and moved keys (made-up rows)."""

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tributary.operators.latest import latest_per_key
from tributary.sinks.keyed import COPY_ON_WRITE, MERGE_ON_READ, KeyedTable

SCHEMA = "k STRING, v STRING, ts TIMESTAMP_NTZ, day STRING"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA + ", _seq BIGINT")


def day(n):
    return datetime.datetime(2024, 1, 1 + n, 12, 0, 0)


def table(spark, path, layout):
    return KeyedTable(spark, path, SCHEMA, ["k"], ["ts"], "day", layout)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_per_key_nulls_lowest_and_ties(spark):
    rows = [
        ("a", "1", None, "d", 9),
        ("a", "2", day(0), "d", 1),
        ("b", "3", day(1), "d", 1),
        ("b", "4", day(1), "d", 2),
    ]
    got = as_set(latest_per_key(frame(spark, rows), ["k"], ["ts", "_seq"]))
    assert got == [("a", "2", day(0), "d", 1), ("b", "4", day(1), "d", 2)]


def test_copy_on_write_moves_key_and_keeps_newer_row(spark, work):
    t = table(spark, work, COPY_ON_WRITE)
    t.upsert(frame(spark, [("a", "x", day(0), "2024-01-01", 1), ("b", "y", day(0), "2024-01-01", 2)]), 0)
    # "a" moves to a later day; "b" gets an older (late) row that must not win.
    t.upsert(frame(spark, [("a", "x2", day(3), "2024-01-04", 3), ("b", "old", None, "2023-12-31", 4)]), 1)
    assert as_set(t.read()) == [("a", "x2", day(3), "2024-01-04"), ("b", "y", day(0), "2024-01-01")]
    # Moving the last key out of a day leaves that day empty.
    t.upsert(frame(spark, [("b", "y2", day(5), "2024-01-06", 5)]), 2)
    stored = spark.read.parquet(t.data_path)
    assert stored.filter("day = '2024-01-01'").count() == 0
    assert as_set(t.read()) == [("a", "x2", day(3), "2024-01-04"), ("b", "y2", day(5), "2024-01-06")]


def test_last_key_leaves_a_day_with_special_characters(spark, work):
    t = table(spark, work, COPY_ON_WRITE)
    for i, name in enumerate(["2024/01/01", "1 Jan 2024", "100%+1=a", "2024-01-04"]):
        t.upsert(frame(spark, [("a", str(i), day(i), name, i)]), i)
        assert as_set(t.read()) == [("a", str(i), day(i), name)]


def test_empty_and_missing_days_stay_apart(spark, work):
    for layout in (COPY_ON_WRITE, MERGE_ON_READ):
        t = table(spark, f"{work}/{layout}", layout)
        t.upsert(frame(spark, [("a", "1", day(0), "", 1), ("b", "1", day(0), None, 2), ("c", "1", day(0), "d", 3)]), 0)
        t.upsert(frame(spark, [("c", "2", day(1), "", 4)]), 1)
        assert [(r["k"], r["day"]) for r in t.read().sort("k").collect()] == [("a", ""), ("b", None), ("c", "")]
        t.upsert(frame(spark, [("a", "2", day(1), "d", 5)]), 2)
        if layout == MERGE_ON_READ:
            t.compact()
        assert [(r["k"], r["day"]) for r in t.read().sort("k").collect()] == [("a", "d"), ("b", None), ("c", "")]


@pytest.mark.parametrize("same_run", [True, False])
@pytest.mark.parametrize("partition_by", ["day", None])
def test_a_commit_stopped_halfway_loses_no_rows(spark, work, monkeypatch, partition_by, same_run):
    def open_table():
        return KeyedTable(spark, work, SCHEMA, ["k"], ["ts"], partition_by, COPY_ON_WRITE)

    t = open_table()
    t.upsert(frame(spark, [("a", "1", day(0), "d", 1), ("b", "1", day(0), "d", 2), ("c", "1", day(0), "e", 3)]), 0)
    batch = frame(spark, [("a", "2", day(1), "d", 4), ("c", "2", day(1), "f", 5)])

    def stop(rows):
        # The old files are gone and the new ones not there yet.
        gone = spark.createDataFrame([], "k STRING, v STRING, ts TIMESTAMP_NTZ, _seq BIGINT")
        gone.write.mode("overwrite").parquet(f"{t.data_path}/day=d" if partition_by else t.data_path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(t, "_write_data", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            t.upsert(batch, 1)
    assert "b" not in [r["k"] for r in t.read().collect()]
    expected = [("a", "2", day(1), "d"), ("b", "1", day(0), "d"), ("c", "2", day(1), "f")]
    resumed = t if same_run else open_table()
    resumed.upsert(batch, 1)
    assert as_set(resumed.read()) == expected
    # A later run doesn't bring the finished commit back.
    resumed.upsert(frame(spark, [("a", "3", day(2), "f", 6)]), 2)
    later = open_table()
    later.upsert(frame(spark, [("b", "3", day(2), "f", 7)]), 3)
    assert as_set(later.read()) == [("a", "3", day(2), "f"), ("b", "3", day(2), "f"), ("c", "2", day(1), "f")]


def test_replaying_a_batch_changes_nothing(spark, work):
    for layout in (COPY_ON_WRITE, MERGE_ON_READ):
        t = table(spark, f"{work}/{layout}", layout)
        batch = frame(spark, [("a", "x", day(0), "2024-01-01", 1), ("a", "z", day(0), "2024-01-01", 2)])
        t.upsert(batch, 0)
        first = as_set(t.read())
        t.upsert(batch, 0)
        assert as_set(t.read()) == first == [("a", "z", day(0), "2024-01-01")]


ROW = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["p", "q"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=8), cuts=st.lists(st.integers(min_value=1, max_value=7), max_size=3))
def test_batch_cuts_do_not_change_the_table(spark, tmp_path_factory, rows, cuts):
    data = [
        (k, v, None if d is None else day(d), None if d is None else f"2024-01-0{d + 1}", seq)
        for seq, (k, v, d) in enumerate(rows)
    ]
    expected = as_set(latest_per_key(frame(spark, data), ["k"], ["ts", "_seq"]).drop("_seq"))
    bounds = sorted({c for c in cuts if c < len(data)})
    pieces = [data[a:b] for a, b in zip([0, *bounds], [*bounds, len(data)])]
    for layout in (COPY_ON_WRITE, MERGE_ON_READ):
        t = table(spark, str(tmp_path_factory.mktemp("cuts")), layout)
        for batch_id, piece in enumerate(pieces):
            t.upsert(frame(spark, piece), batch_id)
        assert as_set(t.read()) == expected


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    sizes=st.lists(st.integers(min_value=0, max_value=120), min_size=1, max_size=60),
    max_messages=st.integers(min_value=1, max_value=7),
)
def test_bounded_batches_respect_limits(spark, tmp_path_factory, sizes, max_messages):
    from tributary.operators.batches import bounded_batches

    # Made-up messages: values of the given byte sizes, one NULL, one repeated delivery.
    rows = [(i, "x" * n) for i, n in enumerate(sizes)] + [(len(sizes), None), (0, "x" * sizes[0])]
    df = spark.createDataFrame(rows, "seq BIGINT, value STRING")
    limit = 100
    got = bounded_batches(
        df, str(tmp_path_factory.mktemp("drain")), max_messages=max_messages, max_bytes=limit, partitions=3
    ).collect()
    assert sorted(r["seq"] for r in got) == list(range(len(sizes) + 1))
    batches = {}
    for r in got:
        batches.setdefault(r["batch"], []).append(r)
    assert sorted(batches) == list(range(len(batches)))
    for members in batches.values():
        assert len(members) <= max_messages
        total = sum(len((r["value"] or "").encode()) for r in members)
        assert total <= limit or len(members) == 1
    ordered = sorted(got, key=lambda r: r["seq"])
    assert all(a["batch"] <= b["batch"] for a, b in zip(ordered, ordered[1:]))


def test_bounded_batches_close_in_time(spark, work):
    from datetime import datetime, timedelta

    from tributary.operators.batches import bounded_batches

    # Made-up arrivals: seconds after midnight, some unknown.
    seconds = [None, 0, 0.5, 1.9, 2.1, None, 3, 3.5, 9, None, 9.5, 11.2]
    rows = [(i, "x", None if s is None else datetime(2024, 1, 1) + timedelta(seconds=s)) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "seq BIGINT, value STRING, arrived_at TIMESTAMP_NTZ")
    got = bounded_batches(df, work, partitions=1).collect()
    batches = {}
    for r in got:
        batches.setdefault(r["batch"], []).append(seconds[r["seq"]])
    assert len(got) == len(rows) and 4 <= len(batches) < len(rows)
    for times in batches.values():
        known = [t for t in times if t is not None]
        assert not known or max(known) - min(known) <= 2


def test_draining_follows_arrival_order_across_files(spark, work):
    from tributary.plans.streams import drain_messages_bounded

    # Made-up messages: both files hold messages of the whole topic, and all arrived at once.
    for part in (0, 1):
        spark.range(part, 600, 2).selectExpr("id AS seq", "'x' AS value").coalesce(1).write.mode("append").parquet(f"{work}/event_messages.parquet")
    spark.range(600).selectExpr("id AS seq", "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS arrived_at").write.parquet(f"{work}/event_arrivals.parquet")
    got = sorted(map(tuple, drain_messages_bounded(spark, work).select("seq", "batch").collect()))
    assert [seq for seq, _ in got] == list(range(600))
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:])) and all(a[1] < b[1] for a, b in zip(got, got[3:]))


def test_compaction_keeps_the_table_and_bounds_reads(spark, work, capsys):
    t = table(spark, work, MERGE_ON_READ)
    t.upsert(frame(spark, [("a", "1", day(0), "2024-01-01", 1), ("b", "1", day(0), "2024-01-01", 2)]), 0)
    t.upsert(frame(spark, [("a", "2", day(1), "2024-01-02", 3)]), 1)
    before = as_set(t.read())
    assert t.compact() == 1
    assert as_set(t.read()) == before
    # A late row after compaction still loses to the newer stored row.
    t.upsert(frame(spark, [("a", "old", None, "2023-12-31", 4), ("c", "1", day(2), "2024-01-03", 5)]), 2)
    assert t.compact() == 2 and t.compact() == 2
    t.upsert(frame(spark, [("b", "3", day(4), "2024-01-05", 6)]), 3)
    assert as_set(t.read()) == [
        ("a", "2", day(1), "2024-01-02"),
        ("b", "3", day(4), "2024-01-05"),
        ("c", "1", day(2), "2024-01-03"),
    ]
    # Folded batch folders are pruned from the scan.
    t.read_with_seq().explain("formatted")
    plan = capsys.readouterr().out
    assert any("PartitionFilters" in line and "_batch" in line and "> 2" in line for line in plan.splitlines())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=50)), min_size=1, max_size=40))
def test_max_before_equals_a_running_maximum(spark, values):
    from tributary.operators.arrival import max_before

    # Made-up rows: a value per arrival number, some NULL.
    df = spark.createDataFrame(list(enumerate(values)), "seq BIGINT, v INT")
    got = {r["seq"]: r["seen"] for r in max_before(df, "seq", "v", "seen", partitions=3).collect()}
    best, expected = None, {}
    for seq, v in enumerate(values):
        expected[seq] = best
        if v is not None and (best is None or v > best):
            best = v
    assert got == expected
