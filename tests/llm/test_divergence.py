"""Gaps between the sources of a language, against SQL that writes out every term."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tributary.llm import divergence
from tributary.llm.divergence import SOURCE_DIVERGENCE_SQL, audit_sources

ROWS = [
    (1, "The cat, the CAT; éa", "en", "a"), (2, "the cat sat", "en", "b"), (3, "the cat\x00sat on", "en", "b"),
    (4, "the the the sat", "en", "c"), (5, None, "en", "d"), (6, "le chat", "fr", "a"), (7, "le chat", "fr", None),
    (8, "123 !", None, "a"), (9, "the sat", "en", "a"), (10, "le", "fr", "a"), (11, "", None, None),
    (12, "the cat sat", "en", "b"), (13, "Ünicode ünicode 一二", "de", "x"),
]


def expected(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    if rows:
        con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
    return sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("pairs_at_once", [1_000_000, 3])
def test_small_rows_equal_sql(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(divergence, "PAIRS_AT_ONCE", pairs_at_once)
    docs = spark.createDataFrame(ROWS, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    docs = docs.withColumn("id", F.lit("x")).withColumn("terms", F.lit(0))
    got = audit_sources(docs)
    assert sorted(map(tuple, got.collect())) == expected(ROWS)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING, lang STRING, source STRING")
    assert audit_sources(docs).collect() == []


def test_sample_documents_equal_sql(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang", "source").collect()]
    assert sorted(map(tuple, audit_sources(docs).collect())) == expected(rows)
