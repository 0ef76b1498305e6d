"""Incremental ingest and continuously refreshed drift metrics."""
