"""Report writers: CSV parts, header sidecars, compaction and snapshots."""
