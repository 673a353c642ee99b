"""Mined negatives, against a plain sort of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tributary.llm import hard_negatives


def plain_negatives(rows):
    valid = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, query, label in valid:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(query, v)), i, other) for i, v, other in valid if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            found = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(anchor, positive, rank, i, -score, -other) for rank, (other, i, _) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [4096, 50])
def test_negatives_equal_a_plain_sort(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 20)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(9)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)], rng.randrange(3)) for i in range(400)]
    rows += [(i, rows[7][1], 1) for i in range(400, 460)]  # a large group of equal vectors
    rows += [(460, None, 1), (470, [1.0, None], 1), (480, [float("nan")] * 9, 1), (490, [float("inf")] * 9, 1), (500, [1.0] * 9, None), (510, [1.5, 2.0], 2), (520, [], 1), (530, [1e5] * 9, 0)]
    frame = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT").withColumns({"id": F.lit("x"), "cell": F.lit(0), "rank": F.lit(1)})
    got = hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0)
    want = plain_negatives(rows)
    assert len(want) > 200
    assert sorted(map(tuple, got.collect())) == want


def test_sums_fall():
    sums = [s for s, _, _ in hard_negatives.by_falling_sum(*(hard_negatives.np.array(x) for x in ([3.0, 1.0, 2.0], [5.0, 9.0])))]
    assert sums == sorted(sums, reverse=True) and len(sums) == 6


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    assert hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0).collect() == []
