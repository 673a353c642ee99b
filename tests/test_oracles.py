"""Batch forms of the jobs against their DuckDB statements, on the sample
tables and on the copy with nulls, repeated rows and repeated keys."""

import datetime
import decimal

import duckdb
import pytest

from tributary.plans import events, orders, products, profiles, replicas, streams

TABLES = [
    "event_messages", "user_messages", "envelopes", "order_messages", "profile_messages", "user_dim",
    "layout_rules", "route_rules", "user_changes", "index_docs", "seed_rows", "site_visits", "erasure_requests",
]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def as_rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


def test_catalog_copy_appends_by_position(spark, data_dir, work):
    path = f"{data_dir}/sf0.001"
    copied = replicas.catalog_copy(spark, path, work_dir=work, target_name="copied_twice")
    assert copied.columns == ["userid", "name", "age", "address", "sex", "ts", "createtime", "partition_day"]
    once = as_rows(copied.collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW user_changes AS SELECT * FROM '{path}/user_changes.parquet'")
    assert once == as_rows(con.execute(replicas.CATALOG_COPY_SQL).fetchall())
    again = replicas.catalog_copy(spark, path, target_name="copied_twice")
    assert as_rows(again.collect()) == as_rows([row for row in once for _ in range(2)])


def test_index_round_trip_and_stamp(spark, data_dir, work):
    path = f"{data_dir}/sf0.001"
    load_time = datetime.datetime(2024, 5, 1)
    loaded = replicas.load_index_to_warehouse(spark, path, load_time=load_time, work_dir=work)
    assert {r["update_time"] for r in loaded.collect()} == {load_time}
    docs = replicas.index_documents(replicas.user_table_snapshot(spark, path))
    back = replicas.document_fields(docs).drop("doc_id")
    current = replicas.user_table_snapshot(spark, path).drop("commit_seq", "commit_time")
    assert as_rows(back.collect()) == as_rows(current.collect())


def test_published_records_parse_back(spark, data_dir):
    import json

    path = f"{data_dir}/sf0.001"
    published = replicas.publish_user_records(spark, path).collect()
    changes = {(r["commit_seq"], r["userId"]): r for r in spark.read.parquet(f"{path}/user_changes.parquet").collect()}
    assert len(published) == len(changes)
    for row in published:
        doc = json.loads(row["value"])
        source = changes[(row["commit_seq"], row["userId"])]
        for key in ("userId", "name", "createTime", "address", "age", "sex", "partition_day"):
            assert doc.get(key) == source[key]
        if source["ts"] is None:
            assert "ts" not in doc
        else:
            assert doc["ts"] == source["ts"].strftime("%Y-%m-%d %H:%M:%S.") + f"{source['ts'].microsecond // 1000:03d}"


def test_stamped_replicas_match_statements(spark, data_dir):
    from tributary.plans import streams

    path = f"{data_dir}/sf0.001"
    load_time = datetime.datetime(2024, 5, 1)
    con = duckdb.connect()
    for t in ("user_changes", "profile_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    warehouse = streams.table_to_warehouse(spark, path, load_time=load_time).collect()
    expected = con.execute(
        "SELECT userId, name, createTime, address, age, sex, ts, partition_day, TIMESTAMP '2024-05-01' "
        f"FROM ({replicas.LATEST_USER_ROW_SQL})"
    ).fetchall()
    assert as_rows(warehouse) == as_rows(expected)
    chain = streams.profile_replica_chain(spark, path, load_time=load_time).collect()
    expected = con.execute(
        f"SELECT *, TIMESTAMP '2024-05-01' FROM ({profiles.LATEST_PROFILE_SQL})"
    ).fetchall()
    assert as_rows(chain) == as_rows(expected)
