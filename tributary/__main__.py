"""Run a job from the command line.

    python -m tributary JOB --tables DIR --work DIR [--once] [options]

Streaming jobs run continuously with their processing-time trigger, or with
``--once`` until the input available now is processed (a later run resumes
from the same ``--work`` folder).  Reports run in batch and write Parquet to
``--output``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tributary.sinks.keyed import COPY_ON_WRITE, MERGE_ON_READ
from tributary.sources.tables import read_table, table_path
from tributary.streaming import jobs


STREAMING_JOBS = (
    "enrich-events",
    "normalize-users",
    "route-tables",
    "ingest-orders",
    "ingest-profiles",
    "table-to-warehouse",
    "table-to-index",
    "publish-user-records",
    "drain-events",
)


def _streaming_jobs(spark: SparkSession, args: argparse.Namespace) -> dict[str, Callable[[], jobs.StreamJob]]:
    tables, work = args.tables, args.work
    return {
        "enrich-events": lambda: jobs.EnrichEvents(
            spark,
            table_path(tables, "event_messages"),
            lambda: read_table(spark, tables, "user_dim"),
            work,
            keys=("userID", "partitionDay") if args.daily else ("userID",),
            table_name=args.table_name,
        ),
        "normalize-users": lambda: jobs.NormalizeUsers(
            spark,
            table_path(tables, "user_messages"),
            lambda: read_table(spark, tables, "layout_rules"),
            work,
            layout=MERGE_ON_READ if args.merge_on_read else COPY_ON_WRITE,
            table_name=args.table_name,
        ),
        "route-tables": lambda: jobs.RouteTables(
            spark, table_path(tables, "envelopes"), lambda: read_table(spark, tables, "route_rules"), work
        ),
        "ingest-orders": lambda: jobs.IngestOrders(
            spark,
            table_path(tables, "order_messages"),
            work,
            layout=COPY_ON_WRITE if args.copy_on_write else MERGE_ON_READ,
            start_at_latest=args.latest,
        ),
        "ingest-profiles": lambda: jobs.IngestProfiles(
            spark, table_path(tables, "profile_messages"), work, change_log=True, table_name=args.table_name
        ),
        "table-to-warehouse": lambda: jobs.ReplicateChanges(
            spark, table_path(tables, "user_changes"), work, target="warehouse"
        ),
        "table-to-index": lambda: jobs.ReplicateChanges(spark, table_path(tables, "user_changes"), work, target="index"),
        "publish-user-records": lambda: jobs.PublishRecords(spark, table_path(tables, "user_changes"), work),
        "drain-events": lambda: jobs.DrainTopic(spark, table_path(tables, "event_messages"), work),
    }


def _reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from tributary.plans import events, monitoring, orders, products, profiles, replicas, routes, schemas, timelines, unified, users

    return {
        "quarantine-events": events.quarantine_events,
        "quarantine-user-messages": users.quarantine_user_messages,
        "quarantine-envelopes": routes.quarantine_envelopes,
        "quarantine-orders": orders.quarantine_orders,
        "quarantine-profiles": profiles.quarantine_profiles,
        "rejection-summary": monitoring.rejection_summary,
        "delivery-repeats": monitoring.delivery_repeats,
        "lookup-misses": monitoring.lookup_misses,
        "late-events": monitoring.late_events,
        "validate-route-rules": routes.check_route_rules,
        "validate-layout-rules": users.check_layout_rules,
        "route-rule-sets": routes.route_rule_sets,
        "dedupe-user-dimension": events.dedupe_user_dimension,
        "user-table-snapshot": replicas.user_table_snapshot,
        "user-history": timelines.user_history,
        "unify-users": unified.unify_users,
        "message-outcomes": monitoring.message_outcomes,
        "related-products": products.related_products,
        "topic-schema": schemas.topic_schema,
    }


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tributary", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    p.add_argument("job", help="a streaming job or a report; 'list' shows them")
    p.add_argument("--tables", help="folder holding <name>.parquet input tables")
    p.add_argument("--work", help="job folder for checkpoints and tables (shared storage)")
    p.add_argument("--output", help="where a report writes Parquet")
    p.add_argument("--once", action="store_true", help="process the available input, then stop")
    p.add_argument("--table-name", help="catalog name to register the keyed table under")
    p.add_argument("--daily", action="store_true", help="enrich-events: keep one event per user and day")
    p.add_argument("--merge-on-read", action="store_true", help="normalize-users: merge into an existing table")
    p.add_argument("--copy-on-write", action="store_true", help="ingest-orders: copy-on-write day partitions")
    p.add_argument("--latest", action="store_true", help="ingest-orders: start at the latest message")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    reports = _reports()
    if args.job == "list":
        print("\n".join(sorted(STREAMING_JOBS) + sorted(reports)))
        return 0
    spark = spark or SparkSession.builder.appName(f"tributary {args.job}").getOrCreate()
    if args.job in reports:
        if not (args.tables and args.output):
            raise SystemExit("reports need --tables and --output")
        reports[args.job](spark, args.tables).write.parquet(args.output)
        return 0
    streaming = _streaming_jobs(spark, args)
    if args.job not in streaming:
        raise SystemExit(f"unknown job {args.job!r}; try 'list'")
    if not (args.tables and args.work):
        raise SystemExit("streaming jobs need --tables and --work")
    job = streaming[args.job]()
    if args.once:
        job.run_available()
    else:
        job.start().awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
