"""Repairs that can run again: envelopes out of quarantine, and the user index."""

import json
import re

import pytest

from tributary.plans import reconcile
from tributary.sinks.keyed import Quarantine
from tributary.sources.tables import read_table
from tributary.streaming.jobs import RouteTables, SeedTable

RULES = "id STRING, targetTable STRING, targetField STRING, targetType STRING, sourceField STRING, sourceType STRING"
# Made-up rules: names that aren't safe, and two rules that feed one field.
RULE_ROWS = [
    ("2", "pe-ople", "full name", "STRING", "nm", "STRING"), ("16", "pe-ople", "full_name", "INTEGER", "name", "STRING"),
    ("3", "pe-ople", "age", "INTEGER", "age", "STRING"), ("4", None, "x", "STRING", "x", "STRING"), ("5", "good", "x", "STRING", "x", "STRING"),
    ("6", "pe-ople", "", "STRING", "x", "STRING"),
]


def envelope(seq, table, data):
    return seq, json.dumps({"table": table, "data": data})


ENVELOPES = [
    envelope(1, "pe-ople", {"nm": "Li", "name": "7"}), envelope(2, "pe-ople", {"nm": "Li", "age": "4"}), envelope(3, "good", {"x": "1"}),
    envelope(4, "pe-ople", {"name": "no number"}), envelope(5, "pe_ople", {"nm": "Li"}), (6, "{"), envelope(2, "pe-ople", {"nm": "Li", "age": "4"}),
]
REPAIRED = [(1, "pe_ople", "full_name", "7"), (2, "pe_ople", "age", "4"), (2, "pe_ople", "full_name", "Li")]


def stored(job):
    targets = [sorted(map(tuple, job.target("pe_ople", rules).read().collect())) for rules in [[dict(zip(re.findall(r"(\w+) STRING", RULES), ("1", "pe_ople", f, t, f, "STRING"), strict=True)) for f, t in (("full_name", "STRING"), ("age", "INTEGER"))]]]
    return sorted(map(tuple, job.routed.read().collect())), targets, sorted(r["seq"] for r in job.quarantine.read().collect())


def test_replay_adds_nothing_when_run_again(spark, work, monkeypatch):
    spark.createDataFrame(ENVELOPES, "seq BIGINT, value STRING").write.parquet(f"{work}/topic")
    job = RouteTables(spark, f"{work}/topic", lambda: spark.createDataFrame(RULE_ROWS, RULES), f"{work}/job").run_available()
    before = sorted(map(tuple, job.routed.read().collect()))
    assert before == [(3, "good", "x", "1")]
    release = Quarantine.release

    def stop(self, messages, run):
        raise RuntimeError("stopped")

    monkeypatch.setattr(Quarantine, "release", stop)
    with pytest.raises(RuntimeError):
        job.replay_rejected()
    monkeypatch.setattr(Quarantine, "release", release)
    for _ in range(2):
        job.replay_rejected()
        values, targets, left = stored(job)
        assert values == sorted(before + REPAIRED)
        assert targets == [[(1, "7", None), (2, "Li", 4)]]
        assert left == [4, 5, 6]
        assert sorted(map(tuple, job.repaired().collect())) == REPAIRED


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_reconciled_index_only_holds_newer_and_extra_documents(spark, data_dir, work, part):
    changes = read_table(spark, f"{data_dir}/{part}", "user_changes")
    docs = read_table(spark, f"{data_dir}/{part}", "index_docs")
    fields = ["name", "createTime", "address", "age", "sex", "ts", "partition_day"]
    ours = {r["userId"]: r for r in reconcile.current_rows(changes).collect()}
    theirs = {r["userId"]: r for r in reconcile.documents_as_rows(docs).collect()}
    want = set()
    for user in ours.keys() | theirs.keys():
        a, b = ours.get(user), theirs.get(user)
        if a is None or b is None:
            want.add((user, "missing" if b is None else "extra"))
        elif a["ts"] != b["ts"]:
            behind = b["ts"] is None or (a["ts"] is not None and b["ts"] < a["ts"])
            want.add((user, "behind" if behind else "ahead"))
        elif any(a[f] != b[f] for f in fields):
            want.add((user, "different"))
    index = reconcile.stored_index(docs, f"{work}/index")
    found = reconcile.reconcile(changes, index).collect()
    assert len(found) == len(want) and {(r["userId"], r["problem"]) for r in found} == want
    left = {(r["userId"], r["problem"]) for r in reconcile.reconcile(changes, index).collect()}
    assert left == {x for x in want if x[1] in ("ahead", "extra")}


def test_index_document_with_other_values_is_replaced(spark, data_dir, work):
    changes = read_table(spark, f"{data_dir}/sf0.001", "user_changes")
    docs = reconcile.current_rows(changes).selectExpr("userId AS doc_id", "to_json(struct('made up' AS name, date_format(ts, 'yyyy-MM-dd HH:mm:ss.SSS') AS ts)) AS doc")
    index = reconcile.stored_index(docs, f"{work}/index")
    assert {r["problem"] for r in reconcile.reconcile(changes, index).collect()} == {"different"}
    assert reconcile.reconcile(changes, index).count() == 0


@pytest.mark.parametrize("rate", [40, 1000])
def test_seeding_does_not_depend_on_the_rate(spark, data_dir, work, monkeypatch, rate):
    monkeypatch.setattr(SeedTable, "trigger_seconds", 1)
    rows = spark.read.parquet(f"{data_dir}/sf0.001/seed_rows.parquet")
    job = SeedTable(spark, work, rows, rows_per_second=rate).run_to_end()
    best = {}
    for r in rows.collect():
        key = (r["ts"] is not None, r["ts"], r["seq"])
        if r["uuid"] is not None and (r["uuid"] not in best or key > best[r["uuid"]][0]):
            best[r["uuid"]] = key, (r["uuid"], r["name"], r["age"], r["ts"], r["partition"])
    assert sorted(map(tuple, job.table.read().collect()), key=repr) == sorted((row for _, row in best.values()), key=repr)


def test_visits_are_appended_and_keep_given_nulls(spark, work):
    from tributary.plans.visits import load_visits

    visits = spark.createDataFrame([(1, 1, "a", None), (2, None, "", 5)], "visit_id BIGINT, siteid INT, username STRING, pv BIGINT")
    for times in (1, 2):
        table = load_visits(visits, "visits_for_test", f"{work}/visits")
        assert sorted(map(tuple, table.collect()), key=repr) == sorted([(1, 1, "a", None), (None, 1, "", 5)] * times, key=repr)
    spark.sql("DROP TABLE visits_for_test")
