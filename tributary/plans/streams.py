"""Streaming runs of the ingestion and replication jobs over a tables folder.

Each function runs its job as a Structured Streaming query until the input
available now is processed, in a fresh folder under the session's checkpoint
root, and returns the table the job maintains.  Deployed, the same job
classes (:mod:`tributary.streaming.jobs`) run continuously with a
processing-time trigger and read brokers instead of Parquet folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import decode_orders, once_per_seq
from tributary.operators.sql import sql_over
from tributary.plans.orders import ORDER_COLUMNS
from tributary.plans.replicas import USER_ROW_COLUMNS, document_fields
from tributary.session import new_work_dir, prepare_session
from tributary.sinks.keyed import COPY_ON_WRITE, MERGE_ON_READ
from tributary.sources.streams import change_stream, topic_stream
from tributary.sources.tables import USER_CHANGES_SCHEMA, read_table, table_path
from tributary.streaming.jobs import (
    ORDER_SCHEMA,
    PROFILE_SCHEMA,
    DrainTopic,
    EnrichEvents,
    IndexToWarehouse,
    IngestOrders,
    IngestProfiles,
    NormalizeUsers,
    Preview,
    PublishRecords,
    ReplicateChanges,
    RouteTables,
    SeedTable,
)
from tributary.streaming.orders import OrderTotals, WidenOrders


def run_enrich_events(
    spark: SparkSession,
    tables_dir: str,
    *,
    keys: tuple[str, ...] = ("userID",),
    work_dir: str | None = None,
    table_name: str | None = "enrich_events",
) -> EnrichEvents:
    """Run event enrichment over ``event_messages`` and ``user_dim``."""
    prepare_session(spark)
    job = EnrichEvents(
        spark,
        table_path(tables_dir, "event_messages"),
        lambda: read_table(spark, tables_dir, "user_dim"),
        work_dir or new_work_dir(spark, "enrich_events"),
        keys=keys,
        table_name=table_name,
    )
    return job.run_available()


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known user's latest event, from the streaming enrichment job's table."""
    return run_enrich_events(spark, tables_dir).table.read()


def enrich_events_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known user's latest event per day, from the streaming job's table."""
    job = run_enrich_events(spark, tables_dir, keys=("userID", "partitionDay"), table_name=None)
    return job.table.read()


def run_normalize_users(
    spark: SparkSession,
    tables_dir: str,
    *,
    layout: str = COPY_ON_WRITE,
    work_dir: str | None = None,
    table_name: str | None = "normalized_users",
) -> NormalizeUsers:
    """Run layout normalization over ``user_messages`` and ``layout_rules``."""
    prepare_session(spark)
    job = NormalizeUsers(
        spark,
        table_path(tables_dir, "user_messages"),
        lambda: read_table(spark, tables_dir, "layout_rules"),
        work_dir or new_work_dir(spark, "normalize_users"),
        layout=layout,
        table_name=table_name,
    )
    return job.run_available()


def normalize_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy-on-write user table written by the streaming normalization job."""
    return run_normalize_users(spark, tables_dir).table.read()


def normalize_into_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge-on-read user table, merged when read (no catalog registration)."""
    return run_normalize_users(spark, tables_dir, layout=MERGE_ON_READ, table_name=None).table.read()


def run_route_tables(spark: SparkSession, tables_dir: str, *, work_dir: str | None = None) -> RouteTables:
    """Run envelope routing over ``envelopes`` and ``route_rules``."""
    prepare_session(spark)
    job = RouteTables(
        spark,
        table_path(tables_dir, "envelopes"),
        lambda: read_table(spark, tables_dir, "route_rules"),
        work_dir or new_work_dir(spark, "route_tables"),
    )
    return job.run_available()


def route_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every routed value, as stored by the streaming routing job."""
    return run_route_tables(spark, tables_dir).routed.read()


def people_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people table as the routing job wrote it."""
    return run_route_tables(spark, tables_dir).target("people").read()


def payments_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments table as the routing job wrote it."""
    return run_route_tables(spark, tables_dir).target("payments").read()


def devices_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The devices table as the routing job wrote it."""
    return run_route_tables(spark, tables_dir).target("devices").read()


def audit_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit table as the routing job wrote it."""
    return run_route_tables(spark, tables_dir).target("audit").read()


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that event enrichment wrote to its quarantine table."""
    return run_enrich_events(spark, tables_dir, table_name=None).quarantine.read()


def rejected_user_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that layout normalization wrote to its quarantine table."""
    return run_normalize_users(spark, tables_dir, layout=MERGE_ON_READ, table_name=None).quarantine.read()


def rejected_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The envelopes that routing wrote to its quarantine table."""
    return run_route_tables(spark, tables_dir).quarantine.read()


def skipped_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that order ingestion wrote to its quarantine table."""
    return run_ingest_orders(spark, tables_dir).quarantine.read()


def skipped_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that profile ingestion wrote to its quarantine table."""
    return run_ingest_profiles(spark, tables_dir, table_name=None).quarantine.read()


def replay_rejected_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values of rejected envelopes that routing by corrected rules repaired."""
    job = run_route_tables(spark, tables_dir)
    job.replay_rejected()
    return job.repaired()


def run_ingest_orders(
    spark: SparkSession,
    tables_dir: str,
    *,
    layout: str = MERGE_ON_READ,
    start_at_latest: bool = False,
    topic: str | None = None,
    work_dir: str | None = None,
) -> IngestOrders:
    """Run order ingestion over ``order_messages`` (or the topic folder ``topic``)."""
    prepare_session(spark)
    job = IngestOrders(
        spark,
        topic or table_path(tables_dir, "order_messages"),
        work_dir or new_work_dir(spark, "ingest_orders"),
        layout=layout,
        start_at_latest=start_at_latest,
    )
    return job.run_available()


def ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge-on-read order table written by the streaming ingestion job."""
    return run_ingest_orders(spark, tables_dir).table.read()


def ingest_orders_copy_on_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy-on-write, day-partitioned order table."""
    return run_ingest_orders(spark, tables_dir, layout=COPY_ON_WRITE).table.read()


def order_totals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and money per day and status, from the streaming totals."""
    prepare_session(spark)
    job = OrderTotals(spark, table_path(tables_dir, "order_messages"), new_work_dir(spark, "order_totals"))
    return job.run_available().read()


def enrich_orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its user's values as of the order, from the warehouse table."""
    prepare_session(spark)
    job = WidenOrders(
        spark,
        table_path(tables_dir, "order_messages"),
        lambda: read_table(spark, tables_dir, "user_changes"),
        new_work_dir(spark, "wide_orders"),
    )
    return job.run_available().read()


SEEDED_ROWS_SQL = """
SELECT uuid, name, age, ts, partition FROM seed_rows WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ts DESC NULLS LAST, seq DESC) = 1
"""


def seed_table(spark: SparkSession, tables_dir: str, rows_per_second: int = 50_000) -> DataFrame:
    """The keyed table seeded with all rows of the row generator, at a set rate."""
    prepare_session(spark)
    rows = spark.read.parquet(table_path(tables_dir, "seed_rows"))
    job = SeedTable(spark, new_work_dir(spark, "seed_table"), rows, rows_per_second=rows_per_second)
    return job.run_to_end().table.read()


def run_ingest_profiles(
    spark: SparkSession,
    tables_dir: str,
    *,
    change_log: bool = False,
    work_dir: str | None = None,
    table_name: str | None = "user_profiles",
) -> IngestProfiles:
    """Run profile ingestion over ``profile_messages``."""
    prepare_session(spark)
    job = IngestProfiles(
        spark,
        table_path(tables_dir, "profile_messages"),
        work_dir or new_work_dir(spark, "ingest_profiles"),
        change_log=change_log,
        table_name=table_name,
    )
    return job.run_available()


def ingest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy-on-write profile table registered in the catalog."""
    return run_ingest_profiles(spark, tables_dir).table.read()


def run_replica(
    spark: SparkSession,
    changes_path: str,
    target: str,
    *,
    load_time: object | None = None,
    changes_schema: str = USER_CHANGES_SCHEMA,
    order_column: str = "commit_seq",
    work_dir: str | None = None,
) -> ReplicateChanges:
    """Replicate a change log into the warehouse or the search index."""
    prepare_session(spark)
    job = ReplicateChanges(
        spark,
        changes_path,
        work_dir or new_work_dir(spark, f"replicate_{target}"),
        target=target,
        load_time=load_time,
        changes_schema=changes_schema,
        order_column=order_column,
    )
    return job.run_available()


def table_to_warehouse(spark: SparkSession, tables_dir: str, load_time: object | None = None) -> DataFrame:
    """The warehouse copy of the user table, replicated from its change log."""
    job = run_replica(spark, table_path(tables_dir, "user_changes"), "warehouse", load_time=load_time)
    return job.table.read()


def table_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index of the user table: one document per user, as fields."""
    job = run_replica(spark, table_path(tables_dir, "user_changes"), "index")
    return document_fields(job.table.read())


def profile_replica_chain(spark: SparkSession, tables_dir: str, load_time: object | None = None) -> DataFrame:
    """Profile ingestion, then its changes into the index, then the index into
    the warehouse: the warehouse copy of the latest profiles."""
    prepare_session(spark)
    root = new_work_dir(spark, "profile_replica_chain")
    profiles = run_ingest_profiles(
        spark, tables_dir, change_log=True, work_dir=f"{root}/profiles", table_name="user_profiles"
    )
    index = run_replica(
        spark,
        profiles.change_log.data_path,
        "index",
        changes_schema=PROFILE_SCHEMA + ", _seq BIGINT",
        order_column="_seq",
        work_dir=f"{root}/index",
    )
    index_changes = index.table.data_path
    warehouse = IndexToWarehouse(spark, index_changes, f"{root}/warehouse", load_time=load_time).run_available()
    return warehouse.table.read()


def index_to_warehouse_stream(
    spark: SparkSession, index_path: str, work_dir: str | None = None, load_time: object | None = None
) -> DataFrame:
    """Load an index's document change log into the warehouse, streaming."""
    job = IndexToWarehouse(spark, index_path, work_dir or new_work_dir(spark, "index_to_warehouse"), load_time=load_time)
    return job.run_available().table.read()


# The preview's projection over decoded order messages: every JSON object,
# merged or not, with its version and day.
PREVIEW_ORDERS_SQL = (
    "SELECT seq, " + ", ".join(ORDER_COLUMNS) + " FROM decoded_orders "
    "WHERE reason IS NULL OR reason = 'no_key'"
)


def preview_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded order message with its version and day, as shown by the
    streaming preview (one row per message, not merged)."""
    prepare_session(spark)
    path = table_path(tables_dir, "order_messages")

    def shown(batch: DataFrame) -> DataFrame:
        decoded = decode_orders(batch)
        return once_per_seq(sql_over(decoded, "decoded_orders", PREVIEW_ORDERS_SQL))

    job = Preview(spark, lambda: topic_stream(spark, path), new_work_dir(spark, "preview_orders"), transform=shown, console=True)
    job.run_available()
    return job.read("seq BIGINT, " + ORDER_SCHEMA).dropDuplicates(["seq"])


def follow_user_changes(spark: SparkSession, tables_dir: str, after_commit: int | None = None) -> DataFrame:
    """Each change row of the user table after a starting commit, as shown by
    the streaming follower (polling every 4 s when run continuously)."""
    prepare_session(spark)
    path = table_path(tables_dir, "user_changes")

    def shown(batch: DataFrame) -> DataFrame:
        rows = batch if after_commit is None else batch.filter(F.col("commit_seq") > F.lit(after_commit))
        return rows.select("commit_seq", *USER_ROW_COLUMNS)

    job = Preview(
        spark,
        lambda: change_stream(spark, path, USER_CHANGES_SCHEMA),
        new_work_dir(spark, "follow_user_changes"),
        transform=shown,
        console=True,
        trigger_seconds=4,
    )
    job.run_available()
    schema = (
        "commit_seq BIGINT, userId STRING, name STRING, createTime STRING, address STRING, "
        "age INT, sex INT, ts TIMESTAMP_NTZ, partition_day STRING"
    )
    return job.read(schema)


def follow_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ingestion's commits followed as a stream: each changed order row
    with the commit (batch) that wrote it."""
    ingest = run_ingest_orders(spark, tables_dir)
    changes_schema = (
        "orderId STRING, userId STRING, orderTime STRING, ip STRING, orderMoney DOUBLE, orderStatus INT, "
        "ts STRING, _seq BIGINT, _blank BOOLEAN, partition_day STRING, _batch BIGINT"
    )
    path = ingest.table.data_path

    def shown(batch: DataFrame) -> DataFrame:
        rows = batch.withColumn("partition_day", F.when(F.col("_blank"), "").otherwise(F.col("partition_day")))
        return rows.select(F.col("_batch").alias("commit"), *ORDER_COLUMNS)

    job = Preview(
        spark,
        lambda: change_stream(spark, path, changes_schema),
        new_work_dir(spark, "follow_order_changes"),
        transform=shown,
        console=True,
        trigger_seconds=4,
    )
    job.run_available()
    return job.read("commit BIGINT, " + ORDER_SCHEMA)


def drain_messages_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct event message with the number of the bounded batch
    (at most 100 messages, 1 MiB and 2 s) that drained it."""
    prepare_session(spark)
    job = DrainTopic(
        spark,
        table_path(tables_dir, "event_messages"),
        new_work_dir(spark, "drain_messages"),
        arrivals=lambda: read_table(spark, tables_dir, "event_arrivals"),
        # Files may hold any messages; numbered together, all follow arrival order.
        max_files_per_trigger=None,
    )
    return job.run_available().read()


def publish_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user change rows published as JSON messages by the streaming
    publisher (one folder per batch id, so a restart publishes nothing twice),
    read back from the topic it wrote."""
    prepare_session(spark)
    job = PublishRecords(spark, table_path(tables_dir, "user_changes"), new_work_dir(spark, "publish_user_records"))
    return job.run_available().read()
