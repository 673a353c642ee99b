"""Order totals and wide orders: cuts into batches, replays, late versions, broker records."""

import json

import pytest

from tributary.streaming.orders import OrderTotals, WidenOrders

MESSAGES = "seq BIGINT, value STRING"


def message(seq, order, day, status, money, user="u1"):
    return seq, json.dumps({"orderId": order, "userId": user, "orderTime": f"{day} 10:00:00", "orderStatus": status, "orderMoney": money})


# Made-up orders: o1 moves between groups and leaves one empty, and money is hard to add exactly.
ROWS = [
    message(1, "o1", "2024-01-01", 0, 0.1), message(2, "o2", "2024-01-01", 0, 0.2), message(3, "o1", "2024-01-02", 1, -0.3),
    message(4, "o3", "2024-01-01", 0, 1e20), message(5, "o3", "2024-01-01", 2, 5), message(5, "o3", "2024-01-01", 2, 5),
    (6, None), (7, "not json"), message(8, "o2", "2024-01-01", 0, 0.7), message(2, "o2", "2024-01-01", 0, 0.2),
]
TOTALS = [("2024-01-01", 0, 1, 0.7, 0.0), ("2024-01-01", 2, 1, 5.0, 0.0), ("2024-01-02", 1, 1, 0.0, -0.3)]


@pytest.mark.parametrize("size", [1, 3, 100])
def test_totals_do_not_depend_on_cuts(spark, work, size):
    topic = f"{work}/topic"
    for start in range(0, len(ROWS), size):
        spark.createDataFrame(ROWS[start : start + size], MESSAGES).coalesce(1).write.mode("append").parquet(topic)
    job = OrderTotals(spark, topic, f"{work}/job", max_files_per_trigger=1).run_available()
    assert sorted(map(tuple, job.read().collect())) == TOTALS


def test_a_batch_that_failed_after_writing_counts_once(spark, work, monkeypatch):
    topic = f"{work}/topic"
    spark.createDataFrame(ROWS[:2], MESSAGES).write.parquet(topic)
    OrderTotals(spark, topic, f"{work}/job").run_available()
    spark.createDataFrame(ROWS[2:], MESSAGES).write.mode("append").parquet(topic)
    write = OrderTotals.handle

    def stop_after_writing(self, batch, batch_id):
        write(self, batch, batch_id)
        raise RuntimeError("stopped")

    monkeypatch.setattr(OrderTotals, "handle", stop_after_writing)
    with pytest.raises(Exception, match="stopped"):
        OrderTotals(spark, topic, f"{work}/job").run_available()
    monkeypatch.setattr(OrderTotals, "handle", write)
    job = OrderTotals(spark, topic, f"{work}/job").run_available()
    assert sorted(map(tuple, job.read().collect())) == TOTALS


def test_a_folded_batch_that_is_replayed_counts_once(spark, work, monkeypatch):
    monkeypatch.setattr("tributary.streaming.orders.COMPACT_EVERY", 1)
    test_a_batch_that_failed_after_writing_counts_once(spark, work, monkeypatch)


def test_totals_run_no_python_per_order(spark, work):
    spark.createDataFrame(ROWS, MESSAGES).write.parquet(f"{work}/topic")
    plan = OrderTotals(spark, f"{work}/topic", f"{work}/job").source()._jdf.queryExecution().toString()
    assert "InPandas" not in plan


def test_refresh_takes_versions_committed_late(spark, work):
    schema = "commit_seq BIGINT, userId STRING, name STRING, address STRING, age INT, sex INT, ts TIMESTAMP_NTZ"
    # Made-up versions of one user; the second is committed after the order was read.
    versions = ["SELECT 1L AS commit_seq, 'u1' AS userId, 'old' AS name, 'x' AS address, 1 AS age, 1 AS sex, TIMESTAMP_NTZ '2024-01-01 08:00:00' AS ts"]
    versions.append(versions[0].replace("1L", "2L").replace("old", "new").replace("08:", "09:"))
    current = [versions[0]]
    spark.createDataFrame([message(1, "o1", "2024-01-01", 0, 1)], MESSAGES).write.parquet(f"{work}/topic")
    job = WidenOrders(spark, f"{work}/topic", lambda: spark.sql(" UNION ALL ".join(current)).select(*[c.split()[0] for c in schema.split(", ")]), f"{work}/job")
    assert [r["name"] for r in job.run_available().read().collect()] == ["old"]
    current.append(versions[1])
    for _ in range(2):
        job.refresh(last_batch=0)
        assert [r["name"] for r in job.read().collect()] == ["new"]


def test_jobs_read_broker_records(spark, work):
    # Made-up broker records in files stand for a broker.
    records = [(0, seq, value) for seq, value in ROWS]
    frame = spark.createDataFrame(records, "partition INT, offset BIGINT, value STRING")
    frame.selectExpr("partition", "offset", "CAST(value AS BINARY) AS value").write.parquet(f"{work}/records")
    spark.conf.set("spark.sql.streaming.schemaInference", "true")
    try:
        job = OrderTotals(spark, {"format": "parquet", "path": f"{work}/records"}, f"{work}/job").run_available()
    finally:
        spark.conf.unset("spark.sql.streaming.schemaInference")
    assert sorted(map(tuple, job.read().collect())) == TOTALS
