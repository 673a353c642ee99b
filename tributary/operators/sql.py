"""SQL over a DataFrame or a micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, view: str, query: str) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``view`` and run ``query``.

    Inside ``foreachBatch`` the view lives in the batch's own session, so
    concurrent queries do not see each other's views."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)
