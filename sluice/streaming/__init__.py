"""Structured Streaming versions of the dump ingest and of the gated publish of snapshots."""
