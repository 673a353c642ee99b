"""Lines are linked within their buckets, however the buckets are cut."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tributary.llm import line_dedup
from tributary.llm.line_dedup import SHINGLE, dedupe_lines, whole_buckets


def test_batches_end_where_buckets_end():
    rng = random.Random(1)
    buckets = sorted(rng.choice([rng.randrange(9), 4]) for _ in range(200))
    batch = pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(range(200), pa.int64())], ["bucket", "node"])
    for size in (1, 2, 7, 50, 300):
        out = list(whole_buckets(batch.slice(i, size) for i in range(0, 200, size)))
        assert [x for part in out for x in part.column(1).to_pylist()] == list(range(200))
        seen = [set(part.column(0).to_pylist()) for part in out]
        assert sum(map(len, seen)) == len(set().union(*seen))


def alike(a, b):
    x, y = ({t.encode()[i : i + SHINGLE] for i in range(max(len(t.encode()) - SHINGLE + 1, 1))} for t in (a, b))
    return 100 * len(x & y) >= 80 * len(x | y)


@pytest.mark.parametrize("block", [1024, 10])
def test_lines_of_a_large_group_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block)
    rng = random.Random(7)
    base = "the quick brown fox jumps over the lazy dog and runs far away from here to the other side of town"
    lines = []
    for _ in range(120):
        text = list(base)
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        lines.append("".join(text))
    lines += ["".join(rng.choices("abcdef ", k=60)) for _ in range(40)]
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if group[i] != group[j] and alike(lines[i], lines[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id BIGINT, text STRING").withColumn("node", F.lit(1))
    kept = {r["doc_id"] for r in dedupe_lines(docs).where("text != ''").collect()}
    want = {group.index(g) for g in set(group)}
    assert want <= kept and len(kept - want) <= 2  # banding may miss a pair at the limit
