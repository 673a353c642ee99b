"""The nearest known value before or after each row of a key, in time order.

A key may hold a third of all rows, so no window spans all rows of a key.
Time is cut into days.  One window runs inside each day of a key; a second one
runs over the days, with one row each, and carries values from day to day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def nearest_known(rows: DataFrame, key: str, order: Sequence[str], value: str, out: str, *, later: bool = False) -> DataFrame:
    """``rows`` with ``out``: the nearest non-null ``value`` of an earlier row of the same ``key``.

    ``order`` starts with a timestamp column and must order the rows of a key
    fully.  With ``later``, the nearest following row counts instead.  Keys
    and times are never null.
    """
    dated = rows.withColumn("_day", F.date_trunc("day", order[0]))
    turn = F.desc if later else F.asc
    before = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "_day").orderBy(*map(turn, order)).rowsBetween(*before)
    across = Window.partitionBy(key).orderBy(turn("_day")).rowsBetween(*before)
    outermost = (F.min_by if later else F.max_by)(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    days = dated.groupBy(key, "_day").agg(outermost.alias("_last"))
    carried = days.select(key, "_day", F.last("_last", ignorenulls=True).over(across).alias("_carried"))
    found = dated.withColumn("_near", F.last(value, ignorenulls=True).over(within))
    return found.join(carried, [key, "_day"]).withColumn(out, F.coalesce("_near", "_carried")).select(*rows.columns, out)
