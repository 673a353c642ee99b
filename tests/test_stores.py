"""Other stores: JDBC lookups and warehouse appends (embedded, in-memory
Derby, no server), topic publishing, partial inserts, generated rows."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tributary.operators.sql import sql_over
from tributary.plans import replicas
from tributary.sinks.warehouse import append_jdbc, insert_columns, with_defaults
from tributary.sources.generated import generated_rows
from tributary.sources.jdbc import jdbc_loader, jdbc_table
from tributary.streaming.jobs import PublishRecords, SeedTable
from tributary.streaming.refresh import Refreshing

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


@pytest.fixture
def derby(request):
    return f"jdbc:derby:memory:{request.node.name.replace('[', '_').replace(']', '_')};create=true"


def test_dimension_from_jdbc_reloads_after_delete(spark, derby):
    # Made-up dimension rows.
    users = spark.createDataFrame([("user_1", "Lee", 30), ("user_2", "Kim", 40)], "userID STRING, userName STRING, userAge INT")
    append_jdbc(users, derby, "USER_DIM", DERBY)
    snapshot = Refreshing(jdbc_loader(spark, derby, "USER_DIM", DERBY), 0)
    assert {r["userID"] for r in snapshot.get().collect()} == {"user_1", "user_2"}
    remaining = users.filter(F.col("userID") == "user_2")
    remaining.write.jdbc(derby, "USER_DIM", mode="overwrite", properties={**DERBY, "truncate": "true"})
    assert {r["userID"] for r in snapshot.get().collect()} == {"user_2"}
    assert snapshot.loads >= 2


def test_warehouse_append_round_trip(spark, data_dir, derby):
    rows = replicas.warehouse_rows(
        spark.read.parquet(f"{data_dir}/sf0.001/user_changes.parquet"), datetime.datetime(2024, 5, 1)
    )
    append_jdbc(rows, derby, "USERS_DW", DERBY, batch_size=200)
    back = jdbc_table(spark, derby, "USERS_DW", DERBY)
    assert back.count() == rows.count()
    assert back.select(F.countDistinct("userId")).first()[0] == rows.count()


def test_partial_insert_takes_defaults(spark, tmp_path):
    spark.sql("DROP TABLE IF EXISTS site_visits")
    spark.sql(
        f"CREATE TABLE site_visits (siteid INT, citycode SMALLINT, username STRING, pv BIGINT) "
        f"USING parquet LOCATION '{tmp_path}/site_visits'"
    )
    # Made-up visits without a citycode: an empty name, and a count beyond INT.
    visits = [(1, "", 0), (None, "Ana  ", 2**40)]
    rows = spark.createDataFrame(visits, "siteid INT, username STRING, pv BIGINT")
    insert_columns(spark, "site_visits", rows)
    stored = {(r["siteid"], r["citycode"], r["username"], r["pv"]) for r in spark.table("site_visits").collect()}
    assert stored == {(site, None, name, views) for site, name, views in visits}
    shaped = with_defaults(rows, spark.table("site_visits").schema, {"citycode": 7})
    assert {r["citycode"] for r in shaped.collect()} == {7}


def test_publish_replay_does_not_duplicate(spark, data_dir, work):
    path = f"{data_dir}/sf0.001/user_changes.parquet"
    job = PublishRecords(spark, path, work).run_available()
    first = job.read().count()
    PublishRecords(spark, path, work).run_available()
    published = job.read().collect()
    assert len(published) == first == spark.read.parquet(path).count()
    assert all(isinstance(json.loads(r["value"]), dict) for r in published)


def test_generated_rows_are_repeatable(spark):
    a = generated_rows(spark, 50, seed=7).collect()
    b = generated_rows(spark, 50, seed=7).collect()
    assert a == b and len({r["uuid"] for r in a}) == 50
    assert {r["partition"] for r in a} <= {"par1", "par2", "par3", "par4"}


def test_seed_table_keeps_one_row_per_uuid(spark, work):
    job = SeedTable(spark, work, rows_per_second=50)
    query = job.start({"processingTime": "1 second"})
    try:
        query.awaitTermination(6)
    finally:
        query.stop()
    table = job.table.read()
    assert table.count() == table.select("uuid").distinct().count()


def test_sql_over_a_frame(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "seq BIGINT, v STRING")
    assert sql_over(df, "frame", "SELECT seq FROM frame WHERE v IS NOT NULL").collect()[0]["seq"] == 1


def test_routed_targets_also_append_to_a_database(spark, data_dir, derby, work):
    from tributary.sources.tables import read_table
    from tributary.streaming.jobs import RouteTables

    sf = f"{data_dir}/sf0.001"

    def to_database(table, rows):
        append_jdbc(rows, derby, f"DW_{table.upper()}", DERBY)

    job = RouteTables(
        spark, f"{sf}/envelopes.parquet", lambda: read_table(spark, sf, "route_rules"), work, target_writer=to_database
    ).run_available()
    stored = jdbc_table(spark, derby, "DW_PEOPLE", DERBY)
    assert stored.count() == job.target("people").read().count() > 0


def test_command_line_runs_a_job_and_a_report(spark, data_dir, tmp_path, capsys):
    from tributary.__main__ import main

    sf = f"{data_dir}/sf0.001"
    assert main(["list"]) == 0
    assert "enrich-events" in capsys.readouterr().out
    assert main(["ingest-orders", "--tables", sf, "--work", str(tmp_path / "orders"), "--once"], spark) == 0
    assert main(["rejection-summary", "--tables", sf, "--output", str(tmp_path / "summary")], spark) == 0
    assert spark.read.parquet(str(tmp_path / "summary")).count() > 0
    assert spark.read.parquet(str(tmp_path / "orders" / "table" / "changes")).count() > 0


def test_broker_records_become_messages(spark):
    from tributary.sources.streams import broker_messages

    # Made-up broker records shaped like the Kafka source's rows.
    raw = spark.createDataFrame(
        [(0, 5, bytearray(b'{"a":1}')), (1, 5, bytearray(b"x")), (0, 6, None)],
        "partition INT, offset BIGINT, value BINARY",
    )
    got = sorted(tuple(r) for r in broker_messages(raw).collect())
    assert got == [(5 * 65536, '{"a":1}'), (5 * 65536 + 1, "x"), (6 * 65536, None)]


def test_catalog_table_follows_commits(spark, data_dir, tmp_path):
    from tributary.sources.tables import table_path
    from tributary.streaming.jobs import IngestProfiles

    sf = f"{data_dir}/sf0.001"
    messages = spark.read.parquet(table_path(sf, "profile_messages"))
    hi = messages.agg(F.max("seq")).first()[0]
    topic = str(tmp_path / "topic")
    messages.filter(F.col("seq") <= hi // 2).write.parquet(topic)
    job = IngestProfiles(spark, topic, str(tmp_path / "job"), table_name="profiles_followed")
    job.run_available()
    messages.filter(F.col("seq") > hi // 2).write.mode("append").parquet(topic)
    job.run_available()
    # The catalog table shows exactly the table's rows after both commits.
    assert sorted(tuple(r) for r in spark.table("profiles_followed").collect()) == sorted(
        tuple(r) for r in job.table.read().collect()
    )


def test_routed_fields_take_target_defaults(spark, data_dir, work):
    from tributary.sources.tables import read_table
    from tributary.streaming.jobs import RouteTables

    sf = f"{data_dir}/sf0.001"
    plain = RouteTables(
        spark, f"{sf}/envelopes.parquet", lambda: read_table(spark, sf, "route_rules"), f"{work}/plain"
    ).run_available()
    defaulted = RouteTables(
        spark,
        f"{sf}/envelopes.parquet",
        lambda: read_table(spark, sf, "route_rules"),
        f"{work}/defaulted",
        defaults={"people": {"city": "unknown"}},
    ).run_available()
    before = {r["seq"]: r["city"] for r in plain.target("people").read().collect()}
    after = {r["seq"]: r["city"] for r in defaulted.target("people").read().collect()}
    assert before.keys() == after.keys()
    assert all(after[k] == (v if v is not None else "unknown") for k, v in before.items())


def test_later_index_commits_win_at_equal_versions(spark, work):
    from tributary.streaming.jobs import IndexToWarehouse

    doc = '{"name":"%s","createTime":"2024-02-03 04:05:06","ts":"2024-02-03 04:05:06","partition_day":"2024-02-03"}'
    job = IndexToWarehouse(spark, f"{work}/index", f"{work}/job")
    for number, versions in enumerate(([(1, "old"), (2, "newer")], [(3, "newest")])):
        rows = [("k1", doc % name, seq) for seq, name in versions]
        job.handle(spark.createDataFrame(rows, "doc_id STRING, doc STRING, _seq BIGINT"), number)
    assert [(row.userId, row.name) for row in job.table.read().collect()] == [("k1", "newest")]
