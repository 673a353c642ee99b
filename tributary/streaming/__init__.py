"""Structured Streaming jobs (``foreachBatch`` with checkpoints and
idempotent batch writes) and lookups reloaded on a timer."""
