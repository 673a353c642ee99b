"""Where jobs write: keyed tables (copy-on-write and merge-on-read),
quarantine tables, catalog tables and warehouse loads."""
