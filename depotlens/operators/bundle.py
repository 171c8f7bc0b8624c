"""Offline bundles: what a bundle needs, what storage lacks, and what it weighs.

A bundle holds the latest stable release of each recipe (or seed) per
target plus its run-time dependencies, as artifact files.  Everything here
works on metadata; artifact bytes are only read when a bundle is exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import artifact_file_name, blank, ident_text
from depotlens.operators.latest import in_scope, pick_latest
from depotlens.operators.seeds import seed_resolution

MANIFEST_COLUMNS = ["ident", "target", "origin", "name", "version", "release", "file_name", "is_root"]


def plan_roots(
    wanted: DataFrame, catalog: DataFrame, registry: str = "public", channel: str = "stable", origin: str = "core"
) -> tuple[DataFrame, DataFrame]:
    """Latest release in ``channel`` for each wanted (name, target), and the misses.

    ``wanted`` has columns ``name`` and ``target`` (from recipes or seeds).
    The catalog side is reduced to one pick per package before the join.
    """
    asked = wanted.select("name", "target").distinct()
    picks = pick_latest(
        in_scope(catalog, channel=channel, origins=[origin], registries=[registry]),
        carry=("release", "tdeps"),
    )
    roots = picks.join(asked, ["name", "target"], "left_semi")
    misses = asked.join(picks, ["name", "target"], "left_anti").withColumn("origin", F.lit(origin))
    return roots, misses


def bundle_manifest_from_roots(roots: DataFrame) -> DataFrame:
    """Roots plus their run-time dependencies (under the root's target), one row per (ident, target)."""
    root_rows = roots.select("ident", "target", "origin", "name", "version", "release", F.lit(True).alias("is_root"))
    deps = (
        roots.select("target", F.explode("tdeps").alias("d"))
        .where(
            F.col("d.origin").isNotNull() & F.col("d.name").isNotNull()
            & F.col("d.version").isNotNull() & F.col("d.release").isNotNull()
        )
        .select(
            F.concat_ws("/", "d.origin", "d.name", "d.version", "d.release").alias("ident"), "target",
            F.col("d.origin").alias("origin"), F.col("d.name").alias("name"),
            F.col("d.version").alias("version"), F.col("d.release").alias("release"),
            F.lit(False).alias("is_root"),
        )
    )
    return (
        root_rows.unionByName(deps)
        .groupBy("ident", "target")
        .agg(
            F.first("origin").alias("origin"), F.first("name").alias("name"),
            F.first("version").alias("version"), F.first("release").alias("release"),
            F.bool_or("is_root").alias("is_root"),
        )
        .withColumn("file_name", artifact_file_name())
        .select(*MANIFEST_COLUMNS)
    )


def bundle_manifest(
    plans: DataFrame, catalog: DataFrame, registry: str = "public", channel: str = "stable", origin: str = "core"
) -> tuple[DataFrame, DataFrame]:
    """The manifest of an offline bundle, and the recipes that resolve to no release.

    No exclusion rules apply: a bundle must be complete.
    """
    roots, misses = plan_roots(plans, catalog, registry, channel, origin)
    return bundle_manifest_from_roots(roots), misses


def seed_bundle(
    lines: DataFrame, catalog: DataFrame, artifacts: DataFrame, registry: str = "public"
) -> tuple[DataFrame, DataFrame]:
    """The artifacts each seed list needs offline, and the seed lines that match no release.

    Every release a list resolves to comes with the run-time dependencies its
    catalog row names, under its own target; those lists are taken as complete.
    ``held`` tells whether an artifact of that file name is stored anywhere.
    """
    key = ["list_name", "target", "channel", "ident"]
    seeds = seed_resolution(lines, catalog, registry)
    roots = seeds.where(F.col("ident").isNotNull()).select(*key).distinct()
    releases = in_scope(catalog, registries=[registry]).select("ident", "target", "tdeps")
    parts = ["origin", "name", "version", "release"]
    deps = (
        roots.join(releases, ["ident", "target"])
        .select("list_name", "target", "channel", F.explode("tdeps").alias("d"))
        .where(~F.greatest(*[blank(F.col(f"d.{p}")) for p in parts]))
        .select("list_name", "target", "channel", ident_text(*[F.col(f"d.{p}") for p in parts]).alias("ident"))
    )
    needed = (
        roots.withColumn("is_root", F.lit(True)).unionByName(deps.withColumn("is_root", F.lit(False)))
        .groupBy(*key).agg(F.bool_or("is_root").alias("is_root"))
        .withColumn("file_name", artifact_file_name(*[F.split_part("ident", F.lit("/"), F.lit(i)) for i in range(1, 5)]))
    )
    stored = artifacts.select("file_name").distinct().withColumn("held", F.lit(True))
    bundle = needed.join(stored, "file_name", "left").select(
        *key, "file_name", "is_root", F.coalesce("held", F.lit(False)).alias("held")
    )
    return bundle, seeds.where(F.col("ident").isNull()).drop("ident")


def save_manifest(manifest: DataFrame, misses: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the manifest and the recipes that resolved to no release as Parquet tables."""
    manifest.write.mode(mode).parquet(f"{path}/manifest")
    misses.write.mode(mode).parquet(f"{path}/unresolved_plans")


def missing_artifacts(manifest: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Manifest entries whose file name no stored artifact has, in any folder."""
    return manifest.join(artifacts.select("file_name"), "file_name", "left_anti").select("ident", "target", "file_name")


def bundle_size_estimate(manifest: DataFrame, catalog: DataFrame, registry: str = "public") -> DataFrame:
    """Per target: artifacts, roots, known bytes and entries of unknown size.

    Every manifest row counts; a row with no catalog entry or no usable size
    counts as unknown.
    """
    sizes = in_scope(catalog, registries=[registry]).select("ident", "target", "size_bytes")
    joined = manifest.join(sizes, ["ident", "target"], "left")
    known = F.col("size_bytes").isNotNull() & (F.col("size_bytes") >= 0)
    return joined.groupBy("target").agg(
        F.count("*").alias("artifacts"),
        F.count_if("is_root").alias("roots"),
        F.coalesce(F.sum(F.when(known, F.col("size_bytes"))), F.lit(0)).cast("long").alias("known_bytes"),
        F.count_if(~known).alias("unknown"),
    )


def catalog_files(catalog: DataFrame, registry: str = "public") -> DataFrame:
    """Distinct (ident, target) of a registry with their artifact file name."""
    return (
        in_scope(catalog, registries=[registry])
        .select("ident", "target", artifact_file_name().alias("file_name"))
        .distinct()
    )


def storage_audit(catalog: DataFrame, artifacts: DataFrame, registry: str = "public") -> DataFrame:
    """Releases without an artifact file, and artifact files without a release."""
    files = catalog_files(catalog, registry)
    stored = artifacts.select("path", "file_name")
    no_artifact = files.join(stored, "file_name", "left_anti").select(
        F.lit("no_artifact").alias("problem"), "file_name", "ident", "target", F.lit(None).cast("string").alias("path")
    )
    no_release = stored.join(files, "file_name", "left_anti").select(
        F.lit("no_release").alias("problem"), "file_name",
        F.lit(None).cast("string").alias("ident"), F.lit(None).cast("string").alias("target"), "path",
    )
    return no_artifact.unionByName(no_release)


def artifact_catalog_verification(deps_scan: DataFrame, artifacts: DataFrame, catalog: DataFrame, registry: str = "public") -> DataFrame:
    """Compare each artifact's embedded dependency list with its catalog entry.

    ``deps_scan`` is the artifact dependency scan with reject rows (``error``
    set).  It becomes one row per path, so every archive is read once; an
    unreadable artifact counts as one without dependencies.
    """
    files = in_scope(catalog, registries=[registry]).select(
        "ident", "target", "tdeps", artifact_file_name().alias("file_name")
    )
    matched = artifacts.select("path", "file_name").join(files, "file_name")
    scanned = deps_scan.groupBy("path").agg(
        F.collect_set("dep_ident").alias("embedded"), F.bool_or(F.col("error").isNotNull()).alias("bad")
    )
    parts = ["origin", "name", "version", "release"]
    usable = F.filter("tdeps", lambda d: ~F.greatest(*[blank(d[p]) for p in parts]))
    listed = F.coalesce(F.transform(usable, lambda d: ident_text(*[d[p] for p in parts])), F.array().cast("array<string>"))
    embedded = F.coalesce("embedded", F.array().cast("array<string>"))
    out = matched.join(scanned, "path", "left").select(
        "path", "ident", "target", "bad",
        F.size(F.array_except(embedded, listed)).alias("extra"), F.size(F.array_except(listed, embedded)).alias("missing"),
    )
    status = (
        F.when(F.col("bad"), F.lit("unreadable"))
        .when((F.col("extra") == 0) & (F.col("missing") == 0), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select(
        "path", "ident", "target", status.alias("status"),
        F.col("extra").cast("long").alias("extra"),
        F.col("missing").cast("long").alias("missing"),
    )
