"""Data sinks: published tables, snapshots and incrementally updated tables."""
