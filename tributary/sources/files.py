"""Binary files as rows: images to attach to records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import base64_one_line


def read_binary_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Files under ``folder`` as ``path, name, stem, length, content``.

    ``stem`` is the file name without its extension, used to match a file to
    the record it belongs to."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select(
        "path",
        name.alias("name"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("stem"),
        "length",
        "content",
    )


def attach_files(records: DataFrame, files: DataFrame, key: str, column: str = "image") -> DataFrame:
    """Attach each file, Base64-encoded on one line, to the record whose
    ``key`` equals the file's stem.  Records without a file keep a NULL."""
    encoded = files.select(F.col("stem").alias(key), base64_one_line("content").alias(column))
    return records.join(encoded, key, "left")
