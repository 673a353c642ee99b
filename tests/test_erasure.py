"""Erased users are in no stored file, whatever was compacted or stopped before."""

from datetime import datetime

import pytest

from tributary.plans.erasure import erase, stored_users
from tributary.plans.replicas import CHANGE_COLUMNS
from tributary.sinks.keyed import SEQ, KeyedTable
from tributary.sources.tables import INDEX_DOCS_SCHEMA, USER_CHANGES_SCHEMA

COMPARED = ["userId", "name", "ts"]


def at(day):
    return datetime(2024, 1, day)


def change(commit, user, name, day):
    return commit, at(commit), user, name, None, None, None, None, None if day is None else at(day), None


# Made-up users: "back" returns after the request with an older time, "gone" doesn't.
CHANGES = [change(1, "gone", "Ann", 1), change(2, "back", "Bo", 9), change(5, "back", "Bo", 3), change(2, "stays", "Cy", None), change(5, "late", "Di", 2)]
REQUESTS = [(1, "gone", at(2)), (2, "back", at(1)), (3, "back", at(4)), (4, "indexed", at(4)), (5, "late", at(4)), (6, "unknown", at(9))]
DOCS = [("indexed", '{"name":"Ed"}'), ("gone", '{"name":"Ann"}'), ("stays", '{"name":"old"}'), ("back", "{}")]


@pytest.fixture
def stores(spark, work):
    assert len(CHANGE_COLUMNS) == len(CHANGES[0])
    changes = spark.createDataFrame(CHANGES, USER_CHANGES_SCHEMA)
    requests = spark.createDataFrame(REQUESTS, "request_id BIGINT, userId STRING, requested_at TIMESTAMP_NTZ")
    return *stored_users(changes, spark.createDataFrame(DOCS, INDEX_DOCS_SCHEMA), work), requests


def contents(stores):
    table, index, warehouse, _ = stores
    return (
        sorted(map(tuple, table.read().select(*COMPARED).collect())),
        sorted((r["doc_id"], r["doc"]) for r in index.read().collect()),
        sorted(map(tuple, warehouse.read().collect()), key=repr),
    )


def check(spark, stores):
    table, index, warehouse, _ = stores
    rows, docs, copy = contents(stores)
    assert rows == [("back", "Bo", at(3)), ("late", "Di", at(2)), ("stays", "Cy", None)]
    assert [d[0] for d in docs] == ["back", "late", "stays"] and '"name":"Bo"' in docs[0][1] and docs[2][1] == '{"name":"old"}'
    assert [(r[0], r[1], r[6]) for r in copy] == rows
    stored = spark.read.option("recursiveFileLookup", "true")
    files = stored.schema("userId STRING, ts TIMESTAMP_NTZ").parquet(table.path, warehouse.path).where("userId IS NOT NULL")
    assert {(r["userId"], r["ts"]) for r in files.collect()} == {(r[0], r[2]) for r in rows}
    assert {r["doc_id"] for r in stored.schema("doc_id STRING").parquet(index.path).collect()} - {None} == {"back", "late", "stays"}


@pytest.mark.parametrize("compacted", [False, True])
def test_erased_rows_leave_every_file(spark, stores, compacted):
    if compacted:
        for store in stores[:3]:
            store.compact()
    erase(*stores)
    check(spark, stores)
    before = contents(stores)
    erase(*stores)
    assert contents(stores) == before


def test_an_erasure_writes_no_more_often_for_more_commits(spark, work, monkeypatch):
    # Made-up users, one per commit.
    rows = [(i, at(1), f"u{i}", "Ann", None, None, None, None, at(1), None) for i in range(40)]
    stores = stored_users(spark.createDataFrame(rows, USER_CHANGES_SCHEMA), spark.createDataFrame(DOCS, INDEX_DOCS_SCHEMA), work)
    written, batches = KeyedTable._append_changes, []

    def count(self, rows, batch_id):
        batches.append(batch_id)
        written(self, rows, batch_id)

    monkeypatch.setattr(KeyedTable, "_append_changes", count)
    asked = [(i, f"u{i}", at(2)) for i in range(0, 40, 2)]
    erase(*stores, spark.createDataFrame(asked, "request_id BIGINT, userId STRING, requested_at TIMESTAMP_NTZ"))
    assert len(batches) < 10 and stores[0].read().count() == 20


def test_a_stopped_erasure_is_finished_by_the_next(spark, stores, monkeypatch):
    written = KeyedTable._append_changes

    def stop(self, rows, batch_id):
        if batch_id >= 0:
            raise RuntimeError("stopped")
        written(self, rows, batch_id)

    monkeypatch.setattr(KeyedTable, "_append_changes", stop)
    with pytest.raises(RuntimeError):
        erase(*stores)
    monkeypatch.setattr(KeyedTable, "_append_changes", written)
    assert stores[0].read_with_seq().where(f"userId = 'stays' AND {SEQ} = 2").count() == 1
    erase(*stores)
    check(spark, stores)
