"""Latest row per key: the reduction behind every keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep, for each key, the whole row that is greatest by ``order``.

    ``order`` lists the version columns by priority; a NULL version ranks
    below every value.  The reduction is an aggregate (``max_by``), so each
    map task first reduces its own rows per key and only one row per key and
    task crosses the shuffle.  A key that holds a large share of all rows
    therefore never lands in one task as a whole group.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    ranking = F.struct(
        *[
            part
            for i, c in enumerate(order)
            for part in (_col(c).isNotNull().alias(f"has{i}"), _col(c).alias(f"v{i}"))
        ]
    )
    reduced = df.groupBy(*keys).agg(F.max_by(F.struct(*values), ranking).alias("_latest"))
    return reduced.select(*keys, "_latest.*").select(*df.columns)
