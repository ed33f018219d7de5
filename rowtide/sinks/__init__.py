"""Sinks with atomic, exactly-once writes: keyed targets, append-only logs and versioned tables."""
