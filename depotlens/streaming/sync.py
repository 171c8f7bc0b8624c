"""Keeping every mirror's channel current as detail responses stream in.

Everything is kept in buckets of packages, and each micro-batch (``foreachBatch``) reads and
rewrites only those that it changes:

1. unusable responses go to ``rejects/batch_id=<id>``;
2. the batch is merged into the catalog of the packages it names (table ``state``; the latest
   ``fetched_at`` per release and target wins, whatever the arrival order);
3. the releases that mirrors lack are picked anew for these packages.  Their dependencies are
   kept twice, by the package that asks for them (``asked``) and by the package asked for
   (``wanted``), so that a dependency that arrives later finds who waits for it;
4. mirrors' rows are planned and written (``snapshots``) for these packages and for those whose
   ``wanted`` rows changed.

Outputs are keyed by batch id and overwritten, so a batch replayed after a restart rewrites
the same folders; the stream checkpoint records progress.  A release is uploaded and promoted
at once.  A dependency that upstream does not hold yet waits in ``wanted``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotlens.functions.idents import DEFAULT_SYNC_TARGETS, ident_text
from depotlens.operators.catalog import latest_state
from depotlens.operators.changes import apply_actions
from depotlens.operators.reconcile import foreign_packages, mirror_pairs
from depotlens.plans.sync import action_rows, missing_roots
from depotlens.schema import TABLES
from depotlens.sources.details import detail_rejects, typed_details
from depotlens.streaming.buckets import BucketIndex, bucket_of

STATE = (
    "registry string, ident string, target string, origin string, name string, version string, release string, release_num long, "
    "package_type string, channels array<string>, tdeps array<struct<origin:string,name:string,version:string,release:string>>, "
    "fetched_at timestamp, detail_id long"
)
NEED = ["registry", "upstream", "ident", "target"]
ASKED = "registry string, upstream string, ident string, target string, dep_bucket int"
WANTED = "registry string, upstream string, ident string, target string, root_bucket int"
SNAPSHOT = "registry string, ident string, target string, channels array<string>"


def _numbers(rows: DataFrame, column: str) -> set[int]:
    """The distinct buckets in a column."""
    return {row[0] for row in rows.select(column).distinct().collect()}


def _dependencies(roots: DataFrame, buckets: int) -> DataFrame:
    """What the packages of missing releases ask for, once per mirror, target and asking bucket."""
    asked = roots.select("registry", "upstream", "target", bucket_of("ident", buckets).alias("bucket"), F.explode("tdeps").alias("d"))
    ident = ident_text("d.origin", "d.name", "d.version", "d.release")
    asked = asked.select("registry", "upstream", ident.alias("ident"), "target", "bucket").where("ident is not null").distinct()
    return asked.withColumn("dep_bucket", bucket_of("ident", buckets))


def sync_batch(
    batch: DataFrame,
    batch_id: int,
    out: str,
    registries: DataFrame,
    origins: Sequence[str] | None,
    channel: str,
    targets: Sequence[str] | None,
    buckets: int = 64,
) -> None:
    # Batch ids are consecutive and a batch commits only after its index is
    # written, so the previous one exists whenever this batch runs.
    index = BucketIndex(batch.sparkSession, out, batch_id - 1, buckets)
    detail_rejects(batch).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
    columns = [field.split()[0] for field in STATE.split(", ")]
    rows = typed_details(batch).select(*columns)
    named = _numbers(rows.select(bucket_of("ident", buckets).alias("bucket")), "bucket")

    merged = latest_state(rows.unionByName(index.read("state", STATE, named).select(*columns)), columns)
    index.write("state", merged.withColumn("bucket", bucket_of("ident", buckets)), named, batch_id)

    before = index.read("asked", ASKED, named)
    roots = missing_roots(index.read("state", STATE, named), registries, origins, channel, targets)
    index.write("asked", _dependencies(roots, buckets), named, batch_id)
    after = index.read("asked", ASKED, named)
    differing = after.unionByName(before).groupBy(*after.columns).count().where("count = 1")
    changed = _numbers(differing, "dep_bucket")
    others = index.read("wanted", WANTED, changed).where(~F.col("root_bucket").isin(list(named)))
    own = after.where(F.col("dep_bucket").isin(list(changed))).select(*NEED, F.col("bucket").alias("root_bucket"), F.col("dep_bucket").alias("bucket"))
    index.write("wanted", others.unionByName(own), changed, batch_id)

    stale = named | changed
    catalog = index.read("state", STATE, stale)
    foreign = foreign_packages(catalog, registries, channel=channel, origins=origins, targets=targets)
    roots = missing_roots(catalog, registries, origins, channel, targets)
    arrived = catalog.select(F.col("registry").alias("upstream"), "ident", "target")
    uploads = index.read("wanted", WANTED, stale).join(arrived, NEED[1:], "left_semi")
    actions = (
        action_rows(foreign, 1, "demote", channel)
        .unionByName(action_rows(roots, 2, "upload", "unstable"))
        .unionByName(action_rows(uploads, 2, "upload", "unstable"))
        .unionByName(action_rows(roots, 3, "promote", channel))
    )
    mirrors = catalog.join(mirror_pairs(registries).select("registry"), "registry", "left_semi")
    snapshot = apply_actions(mirrors.select("registry", "ident", "target", "channels"), actions)
    index.write("snapshots", snapshot.withColumn("bucket", bucket_of("ident", buckets)), stale, batch_id)
    index.save(batch_id)


def incremental_sync(
    spark: SparkSession,
    details_path: str,
    registries: DataFrame,
    out: str,
    checkpoint: str,
    origins: Sequence[str] | None = ("core",),
    channel: str = "stable",
    targets: Sequence[str] | None = tuple(DEFAULT_SYNC_TARGETS),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Start the sync stream over detail files in ``details_path``.

    ``buckets`` of packages are read and rewritten as units.  More of them make small
    batches cheaper; the number stays for the life of ``out``.
    """
    reader = spark.readStream.schema(TABLES["pkg_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(details_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: sync_batch(df, bid, out, registries, origins, channel, targets, buckets)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The mirrors' rows as of the newest batch."""
    return BucketIndex(spark, out).read("snapshots", SNAPSHOT).drop("bucket")
