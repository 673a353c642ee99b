"""Token ids as Arrow files of equal-length sequences.

Each file is in Arrow's file format.  Its batches hold two fixed-size lists
per row: ``ids`` and ``mask``, which is false where a file's last sequence is
padded.  All batches but the last have the same number of rows, so a reader
finds any sequence by division, and a memory-mapped file gives it without a
copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.encoding import default_tokenizer, encoder
from tributary.llm.tables import in_slices, map_arrow, read_table, saved
from tributary.session import new_work_dir

SEQUENCE = 2048
ROWS_PER_BATCH = 256


class TokenWriter:
    """Writes a stream of token ids as one file of equal-length sequences."""

    def __init__(self, sink: pa.NativeFile, id_type: pa.DataType, length: int = SEQUENCE) -> None:
        self.length, self.id_type = length, id_type
        self.schema = pa.schema({"ids": pa.list_(id_type, length), "mask": pa.list_(pa.bool_(), length)})
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.count = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= self.length * ROWS_PER_BATCH:
            self._write(final=False)

    def _write(self, final: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        size = self.length * ROWS_PER_BATCH
        while len(ids) >= size or final and len(ids):
            batch, ids = ids[:size], ids[size:]
            mask = np.ones(-(-len(batch) // self.length) * self.length, dtype=bool)
            mask[len(batch) :] = False
            values = np.zeros(len(mask), dtype=self.id_type.to_pandas_dtype())
            values[: len(batch)] = batch
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (values, mask)]
            self.writer.write_batch(pa.record_batch(lists, schema=self.schema))
        self.waiting, self.count = [ids], len(ids)

    def close(self) -> None:
        self._write(final=True)
        self.writer.close()


class TokenFile:
    """Random access to the sequences of one file, and to its ids as one stream."""

    def __init__(self, uri: str) -> None:
        files, path = pa.fs.FileSystem.from_uri(uri)
        local = isinstance(files, pa.fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size
        self.last: tuple[int, pa.RecordBatch] | None = None

    def _batch(self, number: int) -> pa.RecordBatch:
        if self.last is None or self.last[0] != number:
            self.last = number, self.reader.get_batch(number)
        return self.last[1]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence; the ids are not copied."""
        batch = self._batch(number // ROWS_PER_BATCH)
        ids, mask = (batch.column(i)[number % ROWS_PER_BATCH].values for i in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids of the file's stream from ``start`` on."""
        size, parts = self.length * ROWS_PER_BATCH, []
        while count > 0:
            values = self._batch(start // size).column(0).flatten().to_numpy()
            parts.append(values[start % size : start % size + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the token ids of all documents, in ascending order of their ids.

    ``folder`` is a URI that every executor can write to.  Each task writes
    one file under a name of its own attempt and then renames it, so a
    repeated task leaves the same file.  Returns the index: ``file``, the
    document's id, ``start`` (ids before it in the file) and ``n_tokens``.

    Each document ends with ``end_id``.  An empty or null text is that id
    alone.  Null ids come first, and documents with equal ids follow in the
    order of their texts.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        own = encoder(tokenizer)
        id_type = pa.uint16() if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
        name = f"part-{task.partitionId():08d}.arrow"
        files, path = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        draft, tail, position, writer = f"{path}/.{name}-{task.taskAttemptId()}", np.array([end_id], "<u4"), 0, None
        for part in in_slices(batches, 1):
            if writer is None:
                sink = files.open_output_stream(draft)
                writer = TokenWriter(sink, id_type)
            starts, counts = [], []
            for ids in own.encode([text or "" for text in part.column(1).to_pylist()]):
                writer.add(np.concatenate([np.frombuffer(ids, "<u4"), tail]))
                starts.append(position)
                counts.append(len(ids) // 4 + 1)
                position += counts[-1]
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"] * len(starts)), part.column(0), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], ["file", id_column, "start", "n_tokens"])
        if writer is not None:
            writer.close()
            sink.close()
            files.move(draft, f"{path}/{name}")

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column, text_column)
    return saved(map_arrow(ordered, run, f"file STRING, `{id_column}` {kind}, start BIGINT, n_tokens BIGINT"), "token_index")


def read_checksums(index: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Read every document's ids back from the files: its place in the whole
    stream of files, its number of ids and their checksum."""
    kind = index.schema[id_column].dataType.simpleString()
    # One row per file, so this running sum is small.
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("file", F.coalesce(F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for uri, start, count in zip(*(batch.column(x).to_pylist() for x in ("file", "start", "n_tokens")), strict=True):
                if uri != name:
                    name, file = uri, TokenFile(uri)
                sums.append(zlib.crc32(file.ids(start, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(x) for x in ("file", id_column, "start", "n_tokens")] + [pa.array(sums, pa.int64())], ["file", id_column, "start", "n_tokens", "ids_crc32"])

    by_file = index.repartition("file").sortWithinPartitions("file", "start")
    found = map_arrow(by_file.select("file", id_column, "start", "n_tokens"), run, f"file STRING, `{id_column}` {kind}, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")
    return found.join(before, "file").select(id_column, (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each as it is read back."""
    folder = new_work_dir(spark, "token_files")
    return read_checksums(write_token_files(read_table(spark, tables_dir, "documents"), folder, default_tokenizer(), end_id=2))
