"""Typed readers of the raw tables, and the writers of lists and snapshots."""
