"""depotlens: package-catalog reconciliation and dependency analytics on Spark.

The library reads the raw tables of a package registry and its mirrors
(detail responses, paged listings, seed lists, build recipes, keys, members,
upload requests and artifact files) and answers catalog questions for every
registry, origin, channel and target in one Spark job: what is latest, what a
mirror lacks or should not hold, which actions bring it in line, what a
release depends on, what an offline bundle needs, and which policies an
upload or a catalog breaks.

Every operator takes and returns DataFrames; sinks write them.  Modules:

- ``functions``: column expressions shared by all jobs (idents, targets,
  release numbers, version ordering, exclusion rules).
- ``sources``: typed readers of the raw tables and the writers of lists and
  snapshots.
- ``operators``: catalog, latest, reconcile, dependency, seed, bundle,
  artifact, audit and change operators.
- ``plans``: end-to-end jobs that return action tables (sync, move, refresh,
  bundle export and import) and the catalog summary.
- ``streaming``: Structured Streaming versions of the sync and the upload
  audit.
- ``jobs``: one function per named query, taking ``(spark, root)`` where
  ``root`` is a folder holding the tables as ``<table>.parquet``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
