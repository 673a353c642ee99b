"""Extra columns named like those that operators use inside (made-up documents)."""

import pytest
from pyspark.sql import functions as F

from tributary.llm.line_dedup import dedupe_lines
from tributary.llm.mixing import mix
from tributary.llm.quality import apply_rules

NAMES = ["turn_block", "from_source", "mix_bucket", "mix_rank", "mix_source", "removed", "removed_id", "_id", "_lost", "_lines", "_counts", "_keyed", "id", "line", "a.b"]


@pytest.mark.parametrize("operator", [mix, dedupe_lines, apply_rules])
def test_extra_columns_are_kept(spark, operator):
    line = "a line of more than twenty characters that repeats"
    docs = spark.createDataFrame([(i, f"{line}\nnumber {i} " * 3, None if i == 3 else i % 2) for i in range(6)], "doc_id BIGINT, text STRING, source INT")
    extra = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in NAMES])
    plain = {row.doc_id: row.asDict() for row in operator(docs).collect()}
    found = {row["doc_id"]: row.asDict() for row in operator(extra).collect()}
    assert found == {key: row | {name: f"{name}{key}" for name in NAMES} for key, row in plain.items()}
    assert len(found) == 6
