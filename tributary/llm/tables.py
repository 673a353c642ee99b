"""Intermediate tables of multi-step operators, kept in shared storage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from tributary.session import new_work_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared job folder and read back.

    Later steps start from the files, so losing an executor never repeats the
    steps before, and the planner sees the table's real size.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def set_apart(frame: DataFrame, *used: str) -> tuple[DataFrame, list[str]]:
    """``frame`` with its columns renamed by position, and the new names of ``used``.

    So no column of a caller can clash with those that an operator adds.
    """
    names = [f"given_{i}" for i in range(len(frame.columns))]
    return frame.toDF(*names), [names[frame.columns.index(name)] for name in used]


def in_slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, of about ``max_bytes`` of text each.

    A single longer text stays whole, in a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        rows = max(1, int(batch.num_rows * max_bytes / max(text.nbytes, 1)))
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, rows)
            size = 0
            count = 0
            values = part.column(column)
            text = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
            for length in pa.compute.binary_length(values).to_pylist() if text else [8] * len(values):
                size += length or 0
                if count and size > max_bytes:
                    break
                count += 1
            yield part.slice(0, count)
            start += count


def map_arrow(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``frame.mapInArrow``, in Python workers that can import this library.

    Workers of a local session find it where the driver did; on a cluster it
    is installed on every machine.
    """
    environment = frame.sparkSession.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
    return frame.mapInArrow(function, schema)


def map_texts(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``function`` applied to small batches of ``frame``, whose last column is the text."""
    last = len(frame.columns) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, last):
            out = function(part)
            if out is not None and out.num_rows:
                yield out

    return map_arrow(frame, run, schema)
