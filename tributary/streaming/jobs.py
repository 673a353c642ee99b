"""Structured Streaming jobs: topics into keyed tables, and tables into replicas.

Every job is a streaming query whose ``foreachBatch`` handler applies the same
DataFrame transformations as the batch forms in :mod:`tributary.plans`, then
writes the batch idempotently: a replayed batch id overwrites its own output
or merges to the same rows, so a job stopped at any point resumes from its
checkpoint without losing or duplicating input.  No watermark is set: a late
row is never dropped, its version decides whether it replaces the stored row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tributary.functions import stamp
from tributary.operators.arrival import number_rows
from tributary.operators.batches import bounded_batches
from tributary.operators.decode import accepted, decode_events, decode_orders, decode_profiles, once_per_seq, rejected
from tributary.operators.layouts import normalize_layouts, usable_layouts, validate_layout_rules
from tributary.operators.lookup import ENRICHED_COLUMNS, dedupe_dimension, enrich_latest
from tributary.operators.routing import (
    collect_rules,
    corrected_rules,
    reroute_envelopes,
    route_envelopes,
    routed_rows,
    target_fields,
    target_tables,
    typed_target,
    validate_route_rules,
)
from tributary.plans.replicas import USER_ROW_COLUMNS, documents_as_rows, publish_records, user_document
from tributary.session import checkpoint_root, prepare_session
from tributary.sinks.catalog import register_table
from tributary.sinks.keyed import COPY_ON_WRITE, MERGE_ON_READ, SEQ, KeyedTable, Quarantine
from tributary.sources.generated import SEED_SCHEMA, generated_stream
from tributary.sources.streams import change_stream, latest_position, topic_stream
from tributary.sources.tables import USER_CHANGES_SCHEMA, spread
from tributary.streaming.refresh import Refreshing, snapshot_loader

ENRICHED_SCHEMA = (
    "userID STRING, userName STRING, eventTime STRING, userAge INT, productID INT, "
    "ts TIMESTAMP_NTZ, eventType STRING, partitionDay STRING"
)
USER_SCHEMA = (
    "userId STRING, name STRING, createTime STRING, address STRING, age INT, sex INT, "
    "ts TIMESTAMP_NTZ, image BINARY, partitionDay STRING"
)
ORDER_SCHEMA = (
    "orderId STRING, userId STRING, orderTime STRING, ip STRING, orderMoney DOUBLE, "
    "orderStatus INT, ts STRING, partition_day STRING"
)
PROFILE_SCHEMA = (
    "userId STRING, name STRING, createTime STRING, address STRING, age INT, sex INT, "
    "ts TIMESTAMP_NTZ, partition_day STRING"
)
WAREHOUSE_SCHEMA = PROFILE_SCHEMA + ", update_time TIMESTAMP_NTZ"
INDEX_SCHEMA = "doc_id STRING, doc STRING, ts TIMESTAMP_NTZ"
ROUTED_SCHEMA = "seq BIGINT, targetTable STRING, targetField STRING, value STRING"

CHECKPOINT_SECONDS = 5
# Merge-on-read tables fold their change log into a base every this many batches.
COMPACT_EVERY = 100
DIMENSION_RELOAD_SECONDS = 3600
RULE_RELOAD_SECONDS = 120
CHANGE_POLL_SECONDS = 4


def compact_when_due(table: KeyedTable, batch_id: int, every: int | None) -> None:
    """Fold a merge-on-read table's change log after every ``every`` batches,
    so reads scan a base plus recent batches instead of the whole history."""
    if every and table.layout == MERGE_ON_READ and (int(batch_id) + 1) % every == 0:
        table.compact()


class StreamJob:
    """A streaming query with a ``foreachBatch`` handler and its own folder.

    ``work_dir`` holds the query checkpoint and the job's tables; it must be
    on storage every executor can reach, such as the cluster's checkpoint
    folder.
    """

    trigger_seconds = CHECKPOINT_SECONDS

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.spark = prepare_session(spark)
        checkpoint_root(spark)
        self.work = work_dir.rstrip("/")
        # Names the folders this process writes once, such as rule checks.
        self.run_id = uuid.uuid4().hex

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"

    def source(self) -> DataFrame:
        raise NotImplementedError

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, trigger: Mapping | None = None) -> StreamingQuery:
        """Start the query; by default a micro-batch every few seconds."""
        trigger = dict(trigger or {"processingTime": f"{self.trigger_seconds} seconds"})
        return (
            self.source()
            .writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run_available(self) -> "StreamJob":
        """Process all input available now, then stop (resumable later)."""
        query = self.start({"availableNow": True})
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming job failed: {error}")
        return self


class TopicToKeyedTable(StreamJob):
    """Decode a topic, set rejects aside and upsert the rest into a keyed table.

    ``topic_path`` is a folder of messages or the options of a broker topic."""

    def __init__(
        self,
        spark: SparkSession,
        topic_path: str | Mapping[str, str],
        work_dir: str,
        *,
        start_at_latest: bool = False,
        table_name: str | None = None,
        max_files_per_trigger: int | None = None,
        compact_every: int | None = COMPACT_EVERY,
    ) -> None:
        super().__init__(spark, work_dir)
        self.compact_every = compact_every
        self.topic_path = topic_path
        self.start_at_latest = start_at_latest
        self.table_name = table_name
        self.max_files_per_trigger = max_files_per_trigger
        self.quarantine = Quarantine(spark, f"{self.work}/quarantine")
        self.table = self.make_table()

    def make_table(self) -> KeyedTable:
        raise NotImplementedError

    def decode(self, batch: DataFrame) -> DataFrame:
        raise NotImplementedError

    def table_rows(self, decoded: DataFrame) -> DataFrame:
        """Accepted rows in table columns plus ``_seq``."""
        return accepted(decoded).select(*self.table.columns, F.col("seq").alias(SEQ))

    def after_upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Called with the rows a batch upserted; nothing by default."""

    def source(self) -> DataFrame:
        after = None
        if isinstance(self.topic_path, Mapping):
            start = {"startingOffsets": "latest"} if self.start_at_latest else {"startingOffsets": "earliest"}
            return topic_stream(self.spark, start | dict(self.topic_path))
        if self.start_at_latest:
            after = latest_position(self.spark, self.topic_path, self.work)
        return topic_stream(
            self.spark, self.topic_path, after_seq=after, max_files_per_trigger=self.max_files_per_trigger
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self.decode(spread(batch)).persist()
        try:
            self.quarantine.write(rejected(decoded), batch_id)
            rows = self.table_rows(decoded)
            self.table.upsert(rows, batch_id)
            self.after_upsert(rows, batch_id)
        finally:
            decoded.unpersist()
        compact_when_due(self.table, batch_id, self.compact_every)
        if self.table_name:
            register_table(
                self.spark,
                self.table_name,
                self.table.data_path,
                self.table.schema,
                self.table.partition_by,
                self.table.last_partitions,
            )


class EnrichEvents(TopicToKeyedTable):
    """Events joined with a reloaded user dimension; latest event per key.

    ``users`` reads the dimension; it is deduplicated and materialized before
    the first batch and again every ``reload_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic_path: str | Mapping[str, str],
        users: Callable[[], DataFrame],
        work_dir: str,
        *,
        keys: tuple[str, ...] = ("userID",),
        reload_seconds: float = DIMENSION_RELOAD_SECONDS,
        clock: Callable[[], float] | None = None,
        **kwargs,
    ) -> None:
        self.keys = keys
        super().__init__(spark, topic_path, work_dir, **kwargs)
        loader = snapshot_loader(
            spark, lambda: dedupe_dimension(users()), f"{self.work}/dimension", bucket_by="userID"
        )
        self.users = Refreshing(loader, reload_seconds, **({"clock": clock} if clock else {}))

    def make_table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.work}/table", ENRICHED_SCHEMA, list(self.keys), ["ts"], "partitionDay", COPY_ON_WRITE
        )

    def decode(self, batch: DataFrame) -> DataFrame:
        return decode_events(batch)

    def table_rows(self, decoded: DataFrame) -> DataFrame:
        enriched = enrich_latest(accepted(decoded), self.users.get(), self.keys)
        return enriched.select(*ENRICHED_COLUMNS, F.col("seq").alias(SEQ))


class NormalizeUsers(TopicToKeyedTable):
    """Mixed-layout user messages mapped by reloaded layout rules.

    ``layout`` picks copy-on-write (catalog table) or merge-on-read (merged
    into an existing table when read)."""

    def __init__(
        self,
        spark: SparkSession,
        topic_path: str | Mapping[str, str],
        rules: Callable[[], DataFrame],
        work_dir: str,
        *,
        layout: str = COPY_ON_WRITE,
        reload_seconds: float = RULE_RELOAD_SECONDS,
        clock: Callable[[], float] | None = None,
        **kwargs,
    ) -> None:
        self.layout = layout
        super().__init__(spark, topic_path, work_dir, **kwargs)
        self._rules_source = rules
        self.rule_loads = 0
        self.rules = Refreshing(self._load_rules, reload_seconds, **({"clock": clock} if clock else {}))

    def _load_rules(self) -> list[dict]:
        frame = self._rules_source()
        self.rule_loads += 1
        problems = validate_layout_rules(frame)
        problems.write.parquet(f"{self.work}/rule_problems/run={self.run_id}/load={self.rule_loads}")
        return usable_layouts(frame)

    def make_table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.work}/table", USER_SCHEMA, ["userId"], ["ts"], "partitionDay", self.layout
        )

    def decode(self, batch: DataFrame) -> DataFrame:
        return normalize_layouts(batch, self.rules.get())


class IngestOrders(TopicToKeyedTable):
    """Order messages, leniently decoded, latest message per order."""

    def __init__(self, spark: SparkSession, topic_path: str, work_dir: str, *, layout: str = MERGE_ON_READ, **kwargs):
        self.layout = layout
        super().__init__(spark, topic_path, work_dir, **kwargs)

    def make_table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.work}/table", ORDER_SCHEMA, ["orderId"], ["ts"], "partition_day", self.layout
        )

    def decode(self, batch: DataFrame) -> DataFrame:
        return decode_orders(batch)


class IngestProfiles(TopicToKeyedTable):
    """Profile messages into a copy-on-write user table.

    With ``change_log`` the rows each batch writes are also appended to a
    change log that replica jobs follow."""

    def __init__(self, spark: SparkSession, topic_path: str, work_dir: str, *, change_log: bool = False, **kwargs):
        super().__init__(spark, topic_path, work_dir, **kwargs)
        self.change_log = (
            KeyedTable(spark, f"{self.work}/table_changes", PROFILE_SCHEMA, ["userId"], ["ts"], None, MERGE_ON_READ)
            if change_log
            else None
        )

    def make_table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.work}/table", PROFILE_SCHEMA, ["userId"], ["ts"], "partition_day", COPY_ON_WRITE
        )

    def decode(self, batch: DataFrame) -> DataFrame:
        return decode_profiles(batch)

    def after_upsert(self, rows: DataFrame, batch_id: int) -> None:
        if self.change_log is not None:
            # The rows the batch merged, as the table's change feed.
            self.change_log.upsert(rows, batch_id)


class RouteTables(StreamJob):
    """Envelopes routed by reloaded rules to one warehouse table per target.

    Each target's typed rows are stored keyed by ``seq``, so a repeated
    delivery or a replayed batch adds nothing.  A batch writes only to the
    targets that it has rows for.  ``defaults`` gives, per target
    and field, the value a message that omits the field takes.
    ``target_writer(table, rows)`` also appends each target's rows to an
    external warehouse, for example with :func:`tributary.sinks.warehouse.append_jdbc`.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic_path: str | Mapping[str, str],
        rules: Callable[[], DataFrame],
        work_dir: str,
        *,
        defaults: Mapping[str, Mapping[str, object]] | None = None,
        reload_seconds: float = RULE_RELOAD_SECONDS,
        clock: Callable[[], float] | None = None,
        max_files_per_trigger: int | None = None,
        target_writer: Callable[[str, DataFrame], None] | None = None,
    ) -> None:
        super().__init__(spark, work_dir)
        self.topic_path = topic_path
        self.defaults = defaults or {}
        self.target_writer = target_writer
        self.max_files_per_trigger = max_files_per_trigger
        self._rules_source = rules
        self.rule_loads = 0
        self.quarantine = Quarantine(spark, f"{self.work}/quarantine")
        self.routed = KeyedTable(spark, f"{self.work}/routed", ROUTED_SCHEMA, ["seq", "targetField"], [], None)
        self.rules = Refreshing(self._load_rules, reload_seconds, **({"clock": clock} if clock else {}))

    def _load_rules(self) -> list[dict]:
        frame = self._rules_source()
        self.rule_loads += 1
        problems = validate_route_rules(frame)
        problems.write.parquet(f"{self.work}/rule_problems/run={self.run_id}/load={self.rule_loads}")
        return collect_rules(frame)

    def source(self) -> DataFrame:
        return topic_stream(self.spark, self.topic_path, max_files_per_trigger=self.max_files_per_trigger)

    def target(self, table: str, rules: list[dict] | None = None) -> KeyedTable:
        rules = rules if rules is not None else self.rules.get()
        schema = StructType.fromDDL(
            ", ".join(["seq BIGINT"] + [f"`{n}` {t}" for n, t in target_fields(rules, table)])
        )
        return KeyedTable(self.spark, f"{self.work}/targets/{table}", schema, ["seq"], [], None)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rules = self.rules.get()
        routed = route_envelopes(spread(batch), rules).persist()
        try:
            self.quarantine.write(rejected(routed), batch_id)
            self._write_targets(routed, rules, batch_id)
        finally:
            routed.unpersist()

    def _write_targets(self, routed: DataFrame, rules: list[dict], batch_id: int) -> None:
        self.routed.upsert(routed_rows(routed).withColumn(SEQ, F.col("seq")), batch_id)
        given = {r[0] for r in accepted(routed).select("targetTable").distinct().collect()}
        for table in (t for t in target_tables(rules, writable=True) if t in given):
            rows = typed_target(routed, rules, table)
            for name, value in self.defaults.get(table, {}).items():
                if name in rows.columns:
                    rows = rows.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(rows.schema[name].dataType)))
            target = self.target(table, rules)
            target.upsert(rows.withColumn(SEQ, F.col("seq")), batch_id)
            if self.target_writer is not None:
                # An external warehouse append: repeated deliveries within
                # the batch are dropped; a replayed batch appends again.
                self.target_writer(table, once_per_seq(rows))

    def replay_rejected(self) -> None:
        """Route the envelopes in quarantine again, by corrected rules.

        Repaired ones are added to the targets first and then leave the
        quarantine.  After a stop in between, the next run adds the same rows
        in the same place.  Run it while no batch is being routed."""
        rules = self._rules_source()
        run = self.quarantine.releases() + 1
        routed = reroute_envelopes(self.quarantine.read(), collect_rules(rules)).persist()
        try:
            self._write_targets(routed, corrected_rules(collect_rules(rules)), -run)
            self.quarantine.release(accepted(routed).select("seq"), run)
        finally:
            routed.unpersist()

    def repaired(self) -> DataFrame:
        """The routed values of all envelopes that a replay repaired."""
        return self.routed.read().join(self.quarantine.released(), "seq", "left_semi")


class ReplicateChanges(StreamJob):
    """Follow a keyed user table's change log into a replica keyed by user.

    ``target`` is ``"warehouse"`` (rows stamped with the load time) or
    ``"index"`` (one JSON document per user).  A later commit with an older
    ``ts`` never replaces a newer row."""

    trigger_seconds = CHANGE_POLL_SECONDS

    def __init__(
        self,
        spark: SparkSession,
        changes_path: str,
        work_dir: str,
        *,
        target: str = "warehouse",
        load_time: object | None = None,
        changes_schema: str = USER_CHANGES_SCHEMA,
        order_column: str = "commit_seq",
        max_files_per_trigger: int | None = None,
    ) -> None:
        super().__init__(spark, work_dir)
        if target not in ("warehouse", "index"):
            raise ValueError(f"unknown target {target!r}")
        self.changes_path = changes_path
        self.target = target
        self.load_time = load_time
        self.changes_schema = changes_schema
        self.order_column = order_column
        self.max_files_per_trigger = max_files_per_trigger
        if target == "warehouse":
            self.table = KeyedTable(spark, f"{self.work}/warehouse", WAREHOUSE_SCHEMA, ["userId"], ["ts"], None)
        else:
            self.table = KeyedTable(spark, f"{self.work}/index", INDEX_SCHEMA, ["doc_id"], ["ts"], None)

    def source(self) -> DataFrame:
        return change_stream(self.spark, self.changes_path, self.changes_schema, self.max_files_per_trigger)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        seq = F.col(self.order_column).cast("bigint").alias(SEQ)
        if self.target == "warehouse":
            rows = batch.select(*USER_ROW_COLUMNS, stamp(self.load_time).alias("update_time"), seq)
        else:
            rows = batch.select(F.col("userId").alias("doc_id"), user_document().alias("doc"), "ts", seq)
        self.table.upsert(rows, batch_id)
        compact_when_due(self.table, batch_id, COMPACT_EVERY)


class IndexToWarehouse(ReplicateChanges):
    """Follow a search index's document changes into the warehouse: documents
    are read back as typed rows and upserted by userId, stamped with the load
    time."""

    def __init__(self, spark: SparkSession, index_changes: str, work_dir: str, *, load_time: object | None = None):
        super().__init__(
            spark,
            index_changes,
            work_dir,
            target="warehouse",
            load_time=load_time,
            changes_schema=INDEX_SCHEMA + ", _seq BIGINT",
            order_column="_seq",
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = documents_as_rows(batch, SEQ)
        self.table.upsert(rows.select(*USER_ROW_COLUMNS, stamp(self.load_time).alias("update_time"), SEQ), batch_id)


class Preview(StreamJob):
    """Show every row of a stream as it arrives, without merging.

    Each batch is kept in ``folder`` under its batch id (a replayed
    batch overwrites its own rows); with ``console`` the first rows of each
    batch are printed."""

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[], DataFrame],
        work_dir: str,
        *,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        console: bool = False,
        trigger_seconds: float = CHECKPOINT_SECONDS,
    ) -> None:
        super().__init__(spark, work_dir)
        self._source = source
        self.transform = transform or (lambda df: df)
        self.console = console
        self.trigger_seconds = trigger_seconds
        self.folder = f"{self.work}/shown"

    def source(self) -> DataFrame:
        return self._source()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch)
        kept = f"{self.folder}/_batch={int(batch_id)}"
        rows.write.mode("overwrite").parquet(kept)
        if self.console:
            self.spark.read.schema(rows.schema).parquet(kept).show(truncate=False)

    def read(self, schema: StructType | str) -> DataFrame:
        schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        try:
            return self.spark.read.schema(schema).parquet(self.folder).select(*schema.fieldNames())
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)


class DrainTopic(StreamJob):
    """Drain a topic in bounded batches, recording progress in the checkpoint.

    Each micro-batch is numbered into batches of at most ``max_messages``
    messages and ``max_bytes`` bytes, continuing the numbers of earlier
    micro-batches.  ``arrivals`` reads when each message arrived (``seq``,
    ``arrived_at``); then a batch also spans less than ``max_seconds``.  Messages already drained by an earlier micro-batch (a
    repeated delivery) are skipped, and a replayed micro-batch rewrites its
    own rows, so every message is handled exactly once across restarts.
    Deployed on a broker, ``maxOffsetsPerTrigger`` bounds each micro-batch.
    """

    SCHEMA = "seq BIGINT, value STRING, batch BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        topic_path: str | Mapping[str, str],
        work_dir: str,
        *,
        max_messages: int = 100,
        max_bytes: int = 1 << 20,
        max_seconds: int = 2,
        arrivals: Callable[[], DataFrame] | None = None,
        max_files_per_trigger: int | None = 1,
        trigger_seconds: float = 2,
    ) -> None:
        super().__init__(spark, work_dir)
        self.topic_path = topic_path
        self.max_messages = max_messages
        self.max_bytes = max_bytes
        self.max_seconds = max_seconds
        self.arrivals = arrivals
        self.max_files_per_trigger = max_files_per_trigger
        self.trigger_seconds = trigger_seconds
        self.folder = f"{self.work}/drained"

    def source(self) -> DataFrame:
        return topic_stream(self.spark, self.topic_path, max_files_per_trigger=self.max_files_per_trigger)

    def _earlier(self, batch_id: int) -> DataFrame:
        try:
            done = self.spark.read.schema(self.SCHEMA + ", _batch BIGINT").parquet(self.folder)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], self.SCHEMA + ", _batch BIGINT")
        return done.filter(F.col("_batch") < F.lit(int(batch_id)))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self._earlier(batch_id)
        bounds = batch.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if bounds["lo"] is None:
            return
        seen = earlier.filter(F.col("seq").between(bounds["lo"], bounds["hi"])).select("seq")
        # What was drained grows with the topic, so it is never gathered for a broadcast.
        fresh = batch.join(seen.hint("merge"), "seq", "left_anti")
        if self.arrivals is not None:
            fresh = fresh.join(self.arrivals().select("seq", "arrived_at"), "seq", "left")
        last = earlier.agg(F.max("batch")).first()[0]
        numbered = bounded_batches(
            fresh,
            f"{self.work}/staging/_batch={int(batch_id)}",
            max_messages=self.max_messages,
            max_bytes=self.max_bytes,
            max_seconds=self.max_seconds,
            first_batch=0 if last is None else int(last) + 1,
        )
        numbered.write.mode("overwrite").parquet(f"{self.folder}/_batch={int(batch_id)}")

    def read(self) -> DataFrame:
        return self._earlier(1 << 62).select("seq", "value", "batch")


class PublishRecords(StreamJob):
    """Publish change rows of a keyed table as JSON messages.

    Each micro-batch is written under its batch id, so a replay after a
    restart rewrites the same messages instead of publishing them twice.
    With ``kafka_options`` the messages go to a broker topic instead
    (key ``commit_seq:userId``, value the JSON text)."""

    trigger_seconds = CHANGE_POLL_SECONDS

    def __init__(
        self,
        spark: SparkSession,
        changes_path: str,
        work_dir: str,
        *,
        kafka_options: Mapping[str, str] | None = None,
        changes_schema: str = USER_CHANGES_SCHEMA,
    ) -> None:
        super().__init__(spark, work_dir)
        self.changes_path = changes_path
        self.changes_schema = changes_schema
        self.kafka_options = dict(kafka_options or {})
        self.folder = f"{self.work}/topic"

    def source(self) -> DataFrame:
        return change_stream(self.spark, self.changes_path, self.changes_schema)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        records = publish_records(batch)
        if self.kafka_options:
            key = F.concat_ws(":", F.col("commit_seq").cast("string"), "userId")
            records.select(key.alias("key"), "value").write.format("kafka").options(**self.kafka_options).save()
            return
        records.write.mode("overwrite").parquet(f"{self.folder}/_batch={int(batch_id)}")

    def read(self) -> DataFrame:
        schema = "commit_seq BIGINT, userId STRING, value STRING"
        try:
            return self.spark.read.schema(schema).parquet(self.folder).select("commit_seq", "userId", "value")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)


class SeedTable(StreamJob):
    """Generated rows at a set rate into a keyed table.

    ``rows`` holds the rows, numbered by ``seq``; without it random ones are
    made.  The table is keyed by ``uuid`` with version ``ts`` and no partition
    column; ``partition`` is plain data.  A batch takes the rows of one
    trigger interval, so the rate also holds after a stop."""

    def __init__(self, spark: SparkSession, work_dir: str, rows: DataFrame | None = None, *, rows_per_second: int = 1, seed: int = 42) -> None:
        super().__init__(spark, work_dir)
        self.rows_per_second = rows_per_second
        self.seed = seed
        self.table = KeyedTable(spark, f"{self.work}/table", SEED_SCHEMA, ["uuid"], ["ts"], None)
        self.taken = 0
        self.rows = None
        if rows is not None:
            path = f"{self.work}/rows/run={self.run_id}"
            number_rows(rows, "seq", "place").write.parquet(path)
            self.rows = spark.read.parquet(path)

    def source(self) -> DataFrame:
        if self.rows is None:
            return generated_stream(self.spark, self.rows_per_second, seed=self.seed)
        size = self.rows_per_second * self.trigger_seconds
        return self.spark.readStream.format("rate-micro-batch").option("rowsPerBatch", size).load()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.rows is None:
            self.table.upsert(batch.withColumn(SEQ, F.unix_micros(F.col("ts").cast("timestamp"))), batch_id)
            return
        first, last = batch.agg(F.min("value"), F.max("value")).first()
        if first is not None:
            rows = self.rows.where(F.col("place").between(first, last) & F.col("uuid").isNotNull())
            self.table.upsert(rows.withColumn(SEQ, F.col("seq")), batch_id)
            self.taken = last + 1

    def run_to_end(self) -> "SeedTable":
        """Take all rows of the table at the set rate, then stop."""
        total = self.rows.count()
        query = self.start()
        while query.isActive and self.taken < total:
            query.awaitTermination(0.2)
        query.stop()
        if query.exception() is not None:
            raise RuntimeError(f"streaming job failed: {query.exception()}")
        return self
