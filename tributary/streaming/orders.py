"""Streaming jobs over orders: running totals, and wide orders for the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import accepted, decode_orders
from tributary.plans.timelines import WIDE_ORDER_COLUMNS, orders_as_of
from tributary.sinks.keyed import BATCH, SEQ, KeyedTable
from tributary.sources.streams import topic_stream
from tributary.sources.tables import spread
from tributary.streaming.jobs import COMPACT_EVERY, IngestOrders, StreamJob, compact_when_due

SHARE = ["partition_day", "orderStatus", "orderMoney"]
SHARES_SCHEMA = "orderId STRING, partition_day STRING, orderStatus INT, orderMoney DOUBLE"
WIDE_ORDER_SCHEMA = (
    "orderId STRING, userId STRING, orderTime STRING, orderMoney DOUBLE, orderStatus INT, order_ts TIMESTAMP_NTZ, "
    "user_ts TIMESTAMP_NTZ, name STRING, address STRING, age INT, seq BIGINT"
)
# Money is summed in decimals, so that what was added can be taken back exactly.
MONEY = "DECIMAL(30, 12)"
TOTALS = ["orders", "money_in", "money_in_beyond", "money_out", "money_out_beyond"]
TOTALS_SCHEMA = "partition_day STRING, orderStatus INT, orders BIGINT, " + ", ".join(f"{name} DECIMAL(38, 12), {name}_beyond DOUBLE" for name in ("money_in", "money_out"))


class OrderTotals(StreamJob):
    """Orders and money per day and status, current after every batch.

    A keyed table holds each order's latest message number and its share of
    the totals.  An update moves the share from its old group to the new
    one.  Each batch writes what it changes under its own id, and a replayed
    batch starts from the shares before it, so it writes the same again.

    ``topic`` is a folder of messages or the options of a broker topic.
    """

    def __init__(self, spark: SparkSession, topic: str | Mapping[str, str], work_dir: str, *, max_files_per_trigger: int | None = None) -> None:
        super().__init__(spark, work_dir)
        self.topic = topic
        self.max_files_per_trigger = max_files_per_trigger
        self.folder = f"{self.work}/totals"
        self.orders = KeyedTable(spark, f"{self.work}/orders", SHARES_SCHEMA, ["orderId"], [])

    def source(self) -> DataFrame:
        return topic_stream(self.spark, self.topic, max_files_per_trigger=self.max_files_per_trigger)

    def moved_shares(self, batch_id: int) -> DataFrame:
        """The shares that a batch's orders bring (``added``) and those that they had before."""
        share = F.struct(*SHARE)
        latest = self.orders.batch_rows(batch_id).select("orderId", SEQ, share.alias("share"))
        before = self.orders.rows_before(batch_id, latest.select("orderId"))
        both = latest.join(before.select("orderId", F.col(SEQ).alias("seen"), share.alias("held")), "orderId", "left")
        newer = both.where(f"seen IS NULL OR ({SEQ} > seen AND NOT share <=> held)")
        brought = F.struct(F.lit(True).alias("added"), "share")
        taken = F.when(F.col("seen").isNotNull(), F.struct(F.lit(False).alias("added"), F.col("held").alias("share")))
        return newer.select(F.inline(F.array_compact(F.array(brought, taken)))).select("added", "share.*")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        folded = self.orders.compacted_upto()
        if folded is not None and batch_id <= folded:
            return  # a replay of a batch whose totals were written before it was folded
        orders = accepted(decode_orders(spread(batch)))
        self.orders.upsert(orders.select("orderId", *SHARE, F.col("seq").alias(SEQ)), batch_id)
        shares = self.moved_shares(batch_id)
        sign = F.when(F.col("added"), 1).otherwise(-1)

        def signed(value: Column) -> Column:
            return F.sum(F.when(F.col("added"), value).otherwise(-value))

        money = F.col("orderMoney")
        exact = money.try_cast(MONEY)
        sums = [F.sum(sign).alias("orders")]
        for name, counts in (("money_in", money > 0), ("money_out", money < 0)):
            sums += [signed(F.when(counts, exact)).alias(name), signed(F.when(counts & exact.isNull(), money)).alias(f"{name}_beyond")]
        changes = shares.groupBy("partition_day", "orderStatus").agg(*sums)
        changes.write.mode("overwrite").parquet(f"{self.folder}/{BATCH}={int(batch_id)}")
        compact_when_due(self.orders, batch_id, COMPACT_EVERY)

    def read(self) -> DataFrame:
        """The totals as of now; a group without orders has no row."""
        try:
            changes = self.spark.read.schema(TOTALS_SCHEMA).parquet(self.folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            changes = self.spark.createDataFrame([], TOTALS_SCHEMA)
        totals = changes.groupBy("partition_day", "orderStatus").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in TOTALS))
        money = [(F.col(name).cast("double") + F.col(f"{name}_beyond")).alias(name) for name in ("money_in", "money_out")]
        return totals.where("orders > 0").select("partition_day", "orderStatus", "orders", *money)


class WidenOrders(IngestOrders):
    """Orders with their user's values as of the order, upserted into a warehouse table.

    ``changes`` reads the user table's change log.  ``warehouse`` is anything
    with the ``upsert`` of a keyed table, such as a writer for a database; by
    default the table is kept in files.  A batch widens its own orders.
    ``refresh`` widens all orders again, after user versions were committed
    late.
    """

    def __init__(self, spark: SparkSession, topic: str | Mapping[str, str], changes: Callable[[], DataFrame], work_dir: str, *, warehouse: KeyedTable | None = None, **kwargs) -> None:
        super().__init__(spark, topic, work_dir, **kwargs)
        self.changes = changes
        self.warehouse = warehouse or KeyedTable(spark, f"{self.work}/wide_orders", WIDE_ORDER_SCHEMA, ["orderId"], ["seq"])

    def _widen(self, orders: DataFrame, load: int, batch_id: int) -> None:
        wide = orders_as_of(orders.withColumnRenamed(SEQ, "seq"), self.changes())
        self.warehouse.upsert(wide.select(*WIDE_ORDER_COLUMNS, "seq", F.lit(load).cast("bigint").alias(SEQ)), batch_id)

    def after_upsert(self, rows: DataFrame, batch_id: int) -> None:
        # Of equal messages the later load counts; a refresh comes after its batch.
        self._widen(rows.dropDuplicates([SEQ]), 2 * batch_id, batch_id)

    def refresh(self, last_batch: int) -> None:
        """Widen all orders again; ``last_batch`` is the last batch that ended."""
        self._widen(self.table.read_with_seq(), 2 * last_batch + 1, -1 - last_batch)

    def read(self) -> DataFrame:
        return self.warehouse.read().select(*WIDE_ORDER_COLUMNS)
