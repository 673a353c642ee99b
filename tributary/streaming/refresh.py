"""Lookups that a running stream reloads on a timer.

A dimension or rule table is loaded before the first micro-batch and
reloaded once its interval has passed, so rows deleted from the source stop
matching without a restart.  Each good load is written as a snapshot under the
job's shared folder and read back from there: executors read the snapshot,
not the live source, and the planner sees the snapshot's real size when it
chooses between a broadcast and a shuffle join.  If a reload fails, the last
good snapshot stays in use and the next batch tries again.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")


class Refreshing(Generic[T]):
    """A value reloaded when ``every_seconds`` have passed since the last load.

    ``load`` returns the new value; it may raise, in which case the previous
    value is kept.  The first load happens on construction, before any batch.
    """

    def __init__(
        self,
        load: Callable[[], T],
        every_seconds: float,
        clock: Callable[[], float] = time.monotonic,
    ) -> None:
        self._load = load
        self.every_seconds = every_seconds
        self._clock = clock
        self.loads = 0
        self.failures = 0
        self._value = load()
        self._loaded_at = clock()
        self.loads = 1

    def get(self) -> T:
        """The current value, reloading first if it is due."""
        if self._clock() - self._loaded_at >= self.every_seconds:
            self.refresh()
        return self._value

    def refresh(self) -> None:
        """Reload now, keeping the last good value if loading fails."""
        try:
            value = self._load()
        except Exception:
            self.failures += 1
            log.exception("reload failed; keeping the last good snapshot")
            return
        self._value = value
        self._loaded_at = self._clock()
        self.loads += 1


def snapshot_loader(
    spark: SparkSession,
    read: Callable[[], DataFrame],
    store: str,
    *,
    bucket_by: str | None = None,
    buckets: int | None = None,
) -> Callable[[], DataFrame]:
    """A loader that materializes ``read()`` as a Parquet snapshot under ``store``.

    Loads alternate between two slots of a folder named for this process, so
    the snapshot in use is never rewritten underneath a running batch and at
    most two snapshots are kept per run.

    With ``bucket_by`` the snapshot is written as a bucketed catalog table on
    that column.  A dimension too large to broadcast is then joined by
    shuffling only the micro-batch side: the snapshot is already laid out by
    the join key and is not shuffled again for every batch.
    """
    run = uuid.uuid4().hex
    done = {"loads": 0}
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def load() -> DataFrame:
        # The slot not holding the snapshot in use; a failed load retries it.
        slot = (done["loads"] + 1) % 2
        target = f"{store.rstrip('/')}/run={run}/slot={slot}"
        frame = read()
        if bucket_by is None:
            frame.write.mode("overwrite").parquet(target)
            snapshot = spark.read.schema(frame.schema).parquet(target)
        else:
            name = f"snapshot_{run}_{slot}"
            (
                frame.write.mode("overwrite")
                .format("parquet")
                .option("path", target)
                .bucketBy(count, bucket_by)
                .sortBy(bucket_by)
                .saveAsTable(name)
            )
            spark.catalog.refreshTable(name)
            snapshot = spark.table(name)
        done["loads"] += 1
        return snapshot

    return load
