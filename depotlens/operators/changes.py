"""Turning a catalog snapshot into the next one: applying plans and ingesting uploads.

Parquet has no MERGE, so a change is a new snapshot: the old rows joined
once with the actions grouped per (registry, ident, target).  Actions are
applied in phase order within that one row: demotions, then uploads, then
promotions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import ident_text
from depotlens.operators.audits import upload_violations

KEY = ["registry", "ident", "target"]


def _empty() -> F.Column:
    return F.array().cast("array<string>")


def apply_actions(snapshot: DataFrame, actions: DataFrame, upstream_rows: DataFrame | None = None) -> DataFrame:
    """The snapshot after a plan, one row per (registry, ident, target).

    ``snapshot`` holds (registry, ident, target, channels) of the registries
    being changed; ``upstream_rows`` the (registry, ident, target) each
    upload may copy from, with ``registry`` already set to the receiving
    registry; without it every upload can be made, as in a sync plan, which
    names only what upstream holds.  A demote removes a channel and keeps the row; an upload adds
    the row with ``unstable`` unless it is already there; a promote adds a
    channel when the row exists after uploads.  Repeating an action changes
    nothing, so a rerun gives the same snapshot.
    """
    grouped = actions.groupBy(*KEY).agg(
        F.collect_set(F.when(F.col("action") == "demote", F.col("channel"))).alias("demoted"),
        F.collect_set(F.when(F.col("action") == "promote", F.col("channel"))).alias("promoted"),
        F.bool_or(F.col("action") == "upload").alias("uploaded"),
    )
    if upstream_rows is None:
        grouped = grouped.withColumn("available", F.lit(True))
    else:
        uploadable = upstream_rows.select(*KEY).distinct().withColumn("available", F.lit(True))
        grouped = grouped.join(uploadable, KEY, "left")
    current = snapshot.select(*KEY, "channels", F.lit(True).alias("present"))
    j = current.join(grouped, KEY, "full_outer")
    kept = F.array_except(F.coalesce("channels", _empty()), F.coalesce("demoted", _empty()))
    added_row = F.col("present").isNull() & F.coalesce("uploaded", F.lit(False)) & F.coalesce("available", F.lit(False))
    base = F.when(F.col("present"), kept).when(added_row, F.array(F.lit("unstable")))
    channels = F.array_sort(F.array_distinct(F.array_union(base, F.coalesce("promoted", _empty()))))
    return j.where(F.col("present") | added_row).select(*KEY, channels.alias("channels"))


def ingest_uploads(
    uploads: DataFrame, registries: DataFrame, origins: DataFrame, keys: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Status of every distinct upload request, and the catalog rows it adds.

    ``exists`` when the release and target are already in the catalog (or an
    earlier accepted request took them), ``accepted`` when no policy is
    broken, else ``rejected`` with the violations kept.
    """
    checked = upload_violations(uploads, registries, origins, keys).withColumn("ident", ident_text())
    held = catalog.select(*KEY).withColumn("held", F.lit(True))
    j = checked.join(held, KEY, "left")
    ok = (F.size("violations") == 0) & F.col("held").isNull()
    # The earliest valid request per release, as a partial aggregation joined
    # back: a release requested very many times never lands whole in one task.
    firsts = j.where(ok).groupBy(*KEY).agg(
        F.min(F.struct("requested_at", "upload_id")).getField("upload_id").alias("first_id")
    )
    j = j.join(firsts, KEY, "left")
    status = (
        F.when(F.col("held"), F.lit("exists"))
        .when(ok & (F.col("upload_id") == F.col("first_id")), F.lit("accepted"))
        .when(ok, F.lit("exists"))
        .otherwise(F.lit("rejected"))
    )
    result = j.select(
        "upload_id", "registry", "ident", "target", status.alias("status"), "violations",
        "origin", "name", "version", "release", "package_type", "size_bytes",
    )
    return result, accepted_rows(result)


def accepted_rows(result: DataFrame) -> DataFrame:
    """The catalog rows that accepted upload requests add."""
    return result.where(F.col("status") == "accepted").select(
        *KEY, "origin", "name", "version", "release", "package_type", "size_bytes",
        F.array(F.lit("unstable")).alias("channels"),
    )


def ingested_snapshot(snapshot: DataFrame, added: DataFrame) -> DataFrame:
    """The snapshot with accepted uploads added (in ``unstable``); columns of ``snapshot``."""
    extra = added.select(*[F.col(c) if c in added.columns else F.lit(None).cast(t).alias(c)
                           for c, t in snapshot.dtypes])
    return snapshot.unionByName(extra)


def bulk_upload(
    files: DataFrame,
    catalog: DataFrame,
    origins: DataFrame,
    registry: str = "airgap-1",
    auto_create_origins: bool = True,
    force: bool = False,
) -> DataFrame:
    """What uploading stored artifacts into a registry does to each file.

    ``files`` has (path, ident, target), the latter two null for unreadable files.
    Of several files of one release the smallest path counts and the others are
    duplicates.  ``force`` replaces releases that the registry holds already;
    without ``auto_create_origins`` files of unknown origins are refused.
    """
    release = ["ident", "target"]
    first = files.where(F.col("ident").isNotNull()).groupBy(*release).agg(F.min("path").alias("first"))
    held = catalog.where(F.col("registry") == registry).select(*release).distinct().withColumn("held", F.lit(True))
    known = origins.where(F.col("registry") == registry).select("origin").distinct().withColumn("known", F.lit(True))
    status = (
        F.when(F.col("ident").isNull(), "unreadable")
        .when(F.col("path") != F.col("first"), "duplicate")
        .when(F.col("held") & F.lit(not force), "exists")
        .when(F.col("known").isNull() & F.lit(not auto_create_origins), "no_origin")
        .when(F.col("held"), "replaced")
        .otherwise("added")
    )
    return (
        files.withColumn("origin", F.split_part("ident", F.lit("/"), F.lit(1)))
        .join(first.join(held, release, "left"), release, "left")
        .join(known, "origin", "left")
        .select("path", *release, status.alias("status"), "known")
        .select("path", *release, "status", (F.col("status").isin("added", "replaced") & F.col("known").isNull()).alias("new_origin"))
    )


def save_bulk_upload(uploads: DataFrame, snapshot: DataFrame, path: str, registry: str = "airgap-1") -> None:
    """Write a bulk upload's effects as tables: ``catalog``, ``origins`` created, and ``unreadable`` files.

    ``snapshot`` is the registry's catalog before; added releases join it in ``unstable``.
    """
    part = {p: F.split_part("ident", F.lit("/"), F.lit(i)) for i, p in enumerate(["origin", "name", "version", "release"], 1)}
    added = uploads.where("status = 'added'").select(
        F.lit(registry).alias("registry"), "ident", "target", *[c.alias(p) for p, c in part.items()],
        F.array(F.lit("unstable")).alias("channels"),
    )
    ingested_snapshot(snapshot.where(F.col("registry") == registry), added).write.parquet(f"{path}/catalog")
    uploads.where("new_origin").select(F.lit(registry).alias("registry"), part["origin"].alias("origin")).distinct().write.parquet(f"{path}/origins")
    uploads.where("status = 'unreadable'").select("path").write.parquet(f"{path}/unreadable")
