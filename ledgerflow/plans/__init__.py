"""Composite pipelines: Silver build, full refresh, incremental refresh, backfill."""
