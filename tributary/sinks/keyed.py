"""Keyed tables on plain Parquet: the latest row per key, batch by batch.

Rows carry a hidden ``_seq`` column, the arrival number used to break ties
between equal versions: the greatest version wins, then the later arrival.

* **Merge-on-read**: every batch is reduced to one row per key and written to
  its own ``_batch=N`` folder of a change log.  A replayed batch overwrites its
  own folder, so a replay changes nothing.  Reading reduces the change log to
  the latest row per key, so keys stored by earlier runs are updated by newer
  rows and never duplicated.
* **Copy-on-write**: the table holds exactly one row per key, laid out in
  partition folders.  A batch rewrites only the partitions its keys enter or
  leave; a key whose partition value changed leaves its old partition.  The
  new partitions are staged and recorded before they replace the old ones, so
  a batch that stops in between is finished by the next run.

A partition folder can't be named by an empty text, which Spark stores as NULL.
A hidden ``_blank`` column tells the two apart when the table is read here;
the catalog shows both as NULL.

Both layouts reduce rows with an aggregate that combines map-side before the
shuffle, so a key holding a large share of the rows does not gather in one
task.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tributary.operators.latest import latest_per_key

SEQ = "_seq"
BLANK = "_blank"
BATCH = "_batch"
MERGE_ON_READ = "merge_on_read"
COPY_ON_WRITE = "copy_on_write"
# An erasure empties each batch by a small job; so many run side by side.
EMPTIED_AT_ONCE = 16


def _schema(schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


class KeyedTable:
    """A table keeping the row with the greatest version for each key.

    ``schema`` lists the visible columns.  Rows passed to :meth:`upsert` also
    carry ``_seq``.  ``version`` names the version columns by priority; NULL
    versions rank lowest.  Rows with a NULL key are refused by the caller's
    decoding and never reach the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str],
        partition_by: str | None = None,
        layout: str = MERGE_ON_READ,
    ) -> None:
        if layout not in (MERGE_ON_READ, COPY_ON_WRITE):
            raise ValueError(f"unknown layout {layout!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = _schema(schema)
        self.columns = [f.name for f in self.schema.fields]
        self.keys = list(keys)
        self.version = list(version)
        self.partition_by = partition_by
        self.layout = layout
        self.stored_schema = StructType([*self.schema.fields, StructField(SEQ, LongType())])
        self.may_be_blank = partition_by is not None and self.schema[partition_by].dataType == StringType()
        self.run_id = uuid.uuid4().hex
        # Partition values the last copy-on-write commit wrote (None: unknown).
        self.last_partitions: list | None = None
        # Whether an earlier copy-on-write commit may have stopped halfway.
        self.unfinished = True

    # -- reading ---------------------------------------------------------
    @property
    def data_path(self) -> str:
        return f"{self.path}/{'changes' if self.layout == MERGE_ON_READ else 'data'}"

    def _read_or_empty(self, path: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def _stored(self) -> DataFrame:
        """Rows as the files hold them; empty when nothing was written yet."""
        fields = [*self.stored_schema.fields]
        if self.may_be_blank:
            fields.append(StructField(BLANK, BooleanType()))
        if self.layout == MERGE_ON_READ:
            fields.append(StructField(BATCH, LongType()))
        return self._read_or_empty(self.data_path, StructType(fields))

    def _visible(self, stored: DataFrame) -> DataFrame:
        """The visible columns and ``_seq`` of stored rows."""
        return stored.select(*[self._value(name) for name in self.columns], SEQ)

    def _value(self, name: str) -> Column:
        if name == self.partition_by and self.may_be_blank:
            return F.when(F.col(BLANK), "").otherwise(F.col(name)).alias(name)
        return F.col(name)

    def _folder(self) -> Column:
        """The value that names a row's partition folder."""
        part = F.col(self.partition_by)
        return F.nullif(part, F.lit("")).alias(self.partition_by) if self.may_be_blank else part

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BLANK, F.col(self.partition_by).eqNullSafe("")) if self.may_be_blank else rows

    def compacted_upto(self) -> int | None:
        """The last batch folded into a compacted base, if any.  Read from the
        completion marks' folder names: a listing, no Spark job."""
        try:
            marks = self.spark.read.schema("done BOOLEAN, upto BIGINT").parquet(f"{self.path}/base_done")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return None
        found = [int(m.group(1)) for f in marks.inputFiles() if (m := re.search(r"/upto=(\d+)/", f))]
        return max(found) if found else None

    def read_with_seq(self) -> DataFrame:
        """Current rows, one per key, with ``_seq``."""
        if self.layout != MERGE_ON_READ:
            return self._visible(self._stored())
        return latest_per_key(self._unmerged(self._stored()), self.keys, [*self.version, SEQ])

    def _unmerged(self, changes: DataFrame) -> DataFrame:
        """The visible rows of the compacted base, if any, and of the newer batches among ``changes``."""
        upto = self.compacted_upto()
        if upto is None:
            return self._visible(changes)
        # Batches up to the base are folded into it; the _batch filter
        # prunes their folders from the scan.
        base = self.spark.read.schema(self.stored_schema).parquet(f"{self.path}/base/upto={upto}")
        newer = (F.col(BATCH) > F.lit(upto)) | (F.col(BATCH) < 0)
        return base.unionByName(self._visible(changes.filter(newer)))

    def batch_rows(self, batch_id: int) -> DataFrame:
        """The rows that one batch brought to a merge-on-read table, with ``_seq``."""
        return self._visible(self._stored().filter(F.col(BATCH) == F.lit(int(batch_id))))

    def rows_before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` in a merge-on-read table as they were before a batch, with ``_seq``."""
        stored = self._unmerged(self._stored().filter(F.col(BATCH) < F.lit(int(batch_id))))
        return latest_per_key(stored.join(keys, self.keys, "left_semi"), self.keys, [*self.version, SEQ])

    def compact(self) -> int | None:
        """Fold every merge-on-read batch written so far into one base.

        Later reads scan the base plus newer batch folders only.  Nothing is
        deleted: the folded batch folders stay as the table's history.  The
        base counts once its completion mark is written, so a compaction that
        stops halfway is ignored by readers and can simply run again.
        Returns the last batch folded in."""
        if self.layout != MERGE_ON_READ:
            raise ValueError("only merge-on-read tables are compacted")
        changes = self._stored().filter(F.col(BATCH) >= 0)
        top = changes.agg(F.max(BATCH)).first()[0]
        previous = self.compacted_upto()
        if top is None or top == previous:
            return previous
        upto = int(top)
        fresh = changes.filter(F.col(BATCH) <= F.lit(upto))
        if previous is not None:
            fresh = fresh.filter(F.col(BATCH) > F.lit(previous))
        merged = self._visible(fresh)
        if previous is not None:
            base = self.spark.read.schema(self.stored_schema).parquet(f"{self.path}/base/upto={previous}")
            merged = base.select(*self.columns, SEQ).unionByName(merged)
        folded = latest_per_key(merged.select(*self.columns, SEQ), self.keys, [*self.version, SEQ])
        folded.write.mode("overwrite").parquet(f"{self.path}/base/upto={upto}")
        mark = self.spark.createDataFrame([(True,)], "done BOOLEAN")
        mark.write.mode("overwrite").parquet(f"{self.path}/base_done/upto={upto}")
        return upto

    def next_repair(self) -> int:
        """An unused batch id for a write from outside the stream."""
        used = [int(m.group(1)) for f in self._stored().inputFiles() if (m := re.search(rf"/{BATCH}=(-\d+)/", f))]
        return min(used, default=0) - 1

    def read(self) -> DataFrame:
        """The table as of now: one row per key."""
        return self.read_with_seq().select(*self.columns)

    def history(self) -> DataFrame:
        """Every stored row of a merge-on-read table, replaced ones included, with ``_seq``."""
        return self._visible(self._stored())

    # -- writing ---------------------------------------------------------
    def load_commits(self, changes: DataFrame, commit: str) -> None:
        """Fill a new merge-on-read table with a whole change log, as its first batch.

        The column ``commit`` numbers the commits and becomes ``_seq``.  A log
        may have very many small commits, so they don't get folders of their own."""
        rows = changes.select(*self.columns, F.col(commit).alias(SEQ))
        self._append_changes(rows.repartitionByRange(SEQ, *self.keys), 0)

    def erase(self, rows: DataFrame) -> None:
        """Remove rows from all stored files of a merge-on-read table, its history included.

        ``rows`` names them by the key columns, or by those and ``_seq``.  What
        stays of the batches concerned is written to a new batch before they
        are emptied, and a row that is stored twice counts once.  So an
        erasure that stops halfway loses nothing and can simply run again."""
        if self.layout != MERGE_ON_READ:
            raise ValueError("only merge-on-read tables keep a history to erase from")
        stored = self._stored()
        left = stored.join(rows, rows.columns, "left_anti")
        self._fold_again(left)
        touched = [r[0] for r in stored.join(rows, rows.columns, "left_semi").select(BATCH).distinct().collect()]
        if touched:
            self._append_changes(self._visible(left.filter(F.col(BATCH).isin(touched))), self.next_repair())
        empty = self.spark.createDataFrame([], self.stored_schema)
        with ThreadPoolExecutor(EMPTIED_AT_ONCE) as pool:
            list(pool.map(lambda batch_id: self._append_changes(empty, batch_id), touched))

    def _fold_again(self, changes: DataFrame) -> None:
        """Make the compacted base anew from ``changes``, and empty older ones."""
        latest = self.compacted_upto()
        if latest is None:
            return
        folded = self._visible(changes.filter(F.col(BATCH).between(0, latest)))
        latest_per_key(folded, self.keys, [*self.version, SEQ]).write.mode("overwrite").parquet(f"{self.path}/base/upto={latest}")
        files = self.spark.read.schema(self.stored_schema).parquet(f"{self.path}/base").inputFiles()
        for upto in {int(m.group(1)) for f in files if (m := re.search(r"/upto=(\d+)/", f))} - {latest}:
            self.spark.createDataFrame([], self.stored_schema).write.mode("overwrite").parquet(f"{self.path}/base/upto={upto}")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one batch of rows (visible columns plus ``_seq``).

        Replaying the same batch gives the same table.  Writes from outside
        the stream of batches, such as repairs, take negative ids."""
        batch = latest_per_key(rows.select(*self.columns, SEQ), self.keys, [*self.version, SEQ])
        if self.layout == MERGE_ON_READ:
            self._append_changes(batch, batch_id)
        else:
            self._rewrite_partitions(batch)

    def _append_changes(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.data_path}/{BATCH}={int(batch_id)}"
        writer = self._partitioned(batch).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(target)

    @property
    def staging_path(self) -> str:
        # One staging folder per process: rewritten by each batch of this run.
        return f"{self.path}/_staging/run={self.run_id}"

    def _rewrite_partitions(self, batch: DataFrame) -> None:
        if self.unfinished:
            self._finish_stopped_commit()
        batch = batch.persist()
        try:
            current = self._stored()
            if not current.inputFiles():
                if self.partition_by is not None:
                    self.last_partitions = [r[0] for r in batch.select(self._folder()).distinct().collect()]
                self._write_data(batch)
                return
            incoming = batch.select(*self.keys)
            parts: list = [None]
            if self.partition_by is None:
                touched = self._visible(current)
            else:
                old = self._stored_folders(current, incoming)
                parts = [r[0] for r in old.union(batch.select(self._folder())).distinct().collect()]
                self.last_partitions = parts
                touched = self._visible(current.filter(_in_values(self.partition_by, parts)))
            winners = latest_per_key(
                touched.join(incoming, self.keys, "left_semi").unionByName(batch),
                self.keys,
                [*self.version, SEQ],
            )
            rewritten = touched.join(incoming, self.keys, "left_anti").unionByName(winners)
            # Stage the new partitions first: the commit replaces the files
            # they are computed from, and a failed task must still be able to
            # re-read its input.
            rewritten.write.mode("overwrite").parquet(self.staging_path)
            self._record_commit(parts)
            self.unfinished = True
            self._replace_partitions(self.staging_path, parts)
            self._record_commit([])
            self.unfinished = False
        finally:
            batch.unpersist()

    def _replace_partitions(self, staging: str, parts: list) -> None:
        """Put the staged rows in place of the partitions ``parts``.

        Doing it again gives the same table."""
        staged = self.spark.read.schema(self.stored_schema).parquet(staging)
        self._write_data(staged)
        if self.partition_by is not None:
            remaining = {r[0] for r in staged.select(self._folder()).distinct().collect()}
            emptied = [p for p in parts if p not in remaining]
            if emptied:
                self._empty_partitions(self._stored(), emptied)

    def _record_commit(self, parts: list) -> None:
        """Note which partitions this run is replacing; none once it is done."""
        kind = self.schema[self.partition_by].dataType if self.partition_by else StringType()
        noted = self.spark.createDataFrame([(p,) for p in parts], StructType([StructField("part", kind)]))
        noted.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_commits/run={self.run_id}")

    def _finish_stopped_commit(self) -> None:
        """Finish the commit that a stopped run had staged and recorded."""
        kind = self.schema[self.partition_by].dataType if self.partition_by else StringType()
        noted = self._read_or_empty(f"{self.path}/_commits", StructType([StructField("part", kind), StructField("run", StringType())]))
        finished = self._read_or_empty(f"{self.path}/_finished", StructType([StructField("run", StringType())]))
        stopped: dict[str, list] = {}
        if noted.inputFiles():
            for row in noted.join(finished, "run", "left_anti").collect():
                stopped.setdefault(row["run"], []).append(row["part"])
        for run, parts in stopped.items():
            self._replace_partitions(f"{self.path}/_staging/run={run}", parts)
            if run == self.run_id:
                self._record_commit([])
            else:
                done = self.spark.createDataFrame([(run,)], "run STRING")
                done.write.mode("overwrite").parquet(f"{self.path}/_finished/by={self.run_id}")
        self.unfinished = False

    def _stored_folders(self, current: DataFrame, incoming: DataFrame) -> DataFrame:
        """The partitions that hold the keys a batch brings.

        A key may sit in any partition, so this reads the key and partition
        columns of the whole table.  Spark broadcasts or shuffles the batch's
        keys by their measured size."""
        held = current.select(*[self._value(key) for key in self.keys], F.col(self.partition_by).alias("_folder"))
        return held.join(incoming, self.keys, "left_semi").select("_folder")

    def _write_data(self, rows: DataFrame) -> None:
        if self.partition_by is None:
            rows.sortWithinPartitions(*self.keys).select(*self.stored_schema.fieldNames()).write.mode(
                "overwrite"
            ).parquet(self.data_path)
        else:
            # Range-partition by (partition value, key): each partition's files
            # hold sorted key ranges, so key filters skip row groups, and a
            # partition holding a large share of the rows is split over tasks.
            clustered = rows.repartitionByRange(self.partition_by, *self.keys).sortWithinPartitions(
                self.partition_by, *self.keys
            )
            self._partitioned(clustered.select(*self.stored_schema.fieldNames())).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(self.partition_by).parquet(self.data_path)

    def _empty_partitions(self, current: DataFrame, values: list) -> None:
        """Overwrite partitions that no longer hold any key with no rows."""
        part = self.partition_by
        folders = (
            current.filter(_in_values(part, values))
            .select(F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]*$", 1).alias("dir"))
            .distinct()
            .collect()
        )
        empty = self.spark.createDataFrame([], StructType([f for f in self.stored_schema.fields if f.name != part]))
        for row in folders:
            # File paths are given URL-encoded, on top of the folder name's own escapes.
            empty.write.mode("overwrite").parquet(unquote(row["dir"]))


def _in_values(column: str, values: list):
    """``column IN values``, where a NULL in ``values`` also matches NULL."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


class Quarantine:
    """Messages set aside with a reason, one folder per batch.

    A replayed batch overwrites its own folder; reading keeps one row per
    arrival number, so repeated deliveries are listed once.
    """

    SCHEMA = "seq BIGINT, value STRING, reason STRING"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rejected: DataFrame, batch_id: int) -> None:
        rejected.select("seq", "value", "reason").write.mode("overwrite").parquet(
            f"{self.path}/{BATCH}={int(batch_id)}"
        )

    def _read_or_empty(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The messages in quarantine, without those that were released."""
        rows = self._read_or_empty(self.path, self.SCHEMA).select("seq", "value", "reason").dropDuplicates(["seq"])
        return rows.join(self.released(), "seq", "left_anti") if self.releases() else rows

    def release(self, messages: DataFrame, run: int) -> None:
        """Take messages (``seq``) out of quarantine; runs count from 1."""
        messages.distinct().write.mode("overwrite").parquet(f"{self.path}_released/run={int(run)}")

    def releases(self) -> int:
        """The number of the last release."""
        files = self._read_or_empty(f"{self.path}_released", "seq BIGINT").inputFiles()
        return max((int(m.group(1)) for f in files if (m := re.search(r"/run=(\d+)/", f))), default=0)

    def released(self) -> DataFrame:
        return self._read_or_empty(f"{self.path}_released", "seq BIGINT").select("seq").distinct()
