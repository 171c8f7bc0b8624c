"""Mirror snapshots kept as tables in buckets, to which plans are applied in place of a full rewrite.

Each applied plan gives a new version.  It holds only the buckets of packages that the
plan names; the others stay where earlier versions wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators.changes import KEY, apply_actions
from depotlens.streaming.buckets import BucketIndex, bucket_of

TABLE = "snapshots"
SCHEMA = "registry string, ident string, target string, channels array<string>"


def save_mirrors(snapshot: DataFrame, path: str, buckets: int = 256) -> None:
    """Write (registry, ident, target, channels) rows as version 0 of the table at ``path``."""
    index = BucketIndex(snapshot.sparkSession, path, -1, buckets)
    index.write(TABLE, snapshot.select(*KEY, "channels", bucket_of("ident", buckets).alias("bucket")), range(buckets), 0)
    index.save(0)


def read_mirrors(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The rows of a version, by default the newest."""
    return BucketIndex(spark, path, version).read(TABLE, SCHEMA).drop("bucket")


def apply_plan(actions: DataFrame, path: str, version: int, upstream_rows: DataFrame | None = None) -> int:
    """Apply a plan made for ``version`` and return the number of the new version.

    Reads and rewrites only the buckets that ``actions`` name.  Running it again, after a
    failure for example, writes the same version again.  See
    :func:`depotlens.operators.changes.apply_actions` for what actions do.
    """
    index = BucketIndex(actions.sparkSession, path, version)
    if index.buckets is None:
        raise ValueError(f"{path} has no version {version}")
    touched = [row.bucket for row in actions.select(bucket_of("ident", index.buckets).alias("bucket")).distinct().collect()]
    if touched:
        rows = apply_actions(index.read(TABLE, SCHEMA, touched), actions, upstream_rows)
        index.write(TABLE, rows.withColumn("bucket", bucket_of("ident", index.buckets)), touched, version + 1)
    index.save(version + 1)
    return version + 1
