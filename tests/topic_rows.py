"""Small topics for tests."""


def messages(spark, rows):
    """A topic batch ``(seq, value)`` from Python tuples."""
    return spark.createDataFrame(rows, "seq BIGINT, value STRING")
