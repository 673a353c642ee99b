"""tributary: message streams into keyed, day-partitioned analytics tables on Spark.

Jobs decode JSON topic messages and set bad ones aside with a reason, enrich
events from reloaded dimension tables, map and route differently shaped
records by rules held in tables, keep the latest row per key in copy-on-write
or merge-on-read tables, and replicate those tables to warehouses, document
indexes and catalog tables.  The same DataFrame transformations run in batch
and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
