"""One function per named query: ``(spark, root) -> DataFrame``.

``root`` is a folder holding the raw tables as ``<table>.parquet``.  Each
function reads what it needs with explicit schemas; parameters take the defaults
documented on the operator.  Most return a lazy result.  Jobs with a parameter ``out``
also leave tables or files below that folder (by default a new one below the work folder):
what the job is for, and what it could not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators import audits as aud
from depotlens.operators import bundle as bnd
from depotlens.operators import cadence as cad
from depotlens.operators import catalog as cat
from depotlens.operators import changes as chg
from depotlens.operators import dependencies as dep
from depotlens.operators import promotion as promo
from depotlens.operators import latest as lat
from depotlens.operators import reconcile as rec
from depotlens.operators import seeds as sd
from depotlens.operators.reconcile import mirror_pairs
from depotlens.plans import bundles, footprint, preflight, rollback, summary, sync
from depotlens.sources import artifacts as art
from depotlens.sources import details as det
from depotlens.sources import keys
from depotlens.sources import listings as lst
from depotlens.sources import recipes, responses, seeds
from depotlens.streaming import sync as stream_sync
from depotlens.streaming import uploads as stream_uploads
from depotlens.tables import fresh_dir, read_table, saved, table_path, work_dir


# Catalog columns each family of jobs reads; the catalog carries only these.
PICK = ["release_num", "package_type", "channels"]
DEPS = ["tdeps", "build_tdeps"]


def _catalog(spark: SparkSession, root: str, columns: list[str] | None = None, shared: bool = False,
             registry: str | None = None, origin: str | None = None) -> DataFrame:
    """The current catalog with the given columns, of one registry or origin if named.

    ``shared=True`` is for jobs that read the catalog in several branches:
    each branch would otherwise scan and aggregate the detail table again
    (branch filters differ, so Spark cannot reuse the exchange).  The
    catalog is then built once and kept as a Parquet table below the work
    folder, of which each branch reads only its columns.  Single-branch jobs stay lazy so their
    filters reach the scan.
    """
    details = read_table(spark, root, "pkg_details")
    for column, value in (("registry", registry), ("origin", origin)):
        if value is not None:
            details = details.where(F.col(column) == value)
    catalog = cat.current_package_catalog(details, columns)
    if shared:
        work_dir(spark)
        catalog = saved(catalog, "catalog")
    return catalog


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or fresh_dir(spark, job)


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as a Parquet table, read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_package_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Releases of usable responses; they and the others, with reasons, are kept as ``releases`` and ``rejects``."""
    out = _out(spark, out, "details")
    det.save_package_details(read_table(spark, root, "pkg_details"), f"{out}/releases", f"{out}/rejects")
    return spark.read.parquet(f"{out}/releases")


def detail_rejects(spark: SparkSession, root: str) -> DataFrame:
    return det.detail_rejects(read_table(spark, root, "pkg_details"))


def current_package_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current catalog, written as a snapshot partitioned by registry."""
    out, catalog = _out(spark, out, "catalog"), _catalog(spark, root)
    cat.write_snapshot(catalog, f"{out}/snapshot")
    return spark.read.schema(catalog.schema).parquet(f"{out}/snapshot").select(*catalog.columns)


def channel_memberships(spark: SparkSession, root: str) -> DataFrame:
    return cat.channel_memberships(_catalog(spark, root, PICK))


def channel_change_history(spark: SparkSession, root: str) -> DataFrame:
    return cat.channel_change_history(det.load_package_details(read_table(spark, root, "pkg_details")))


def latest_releases(spark: SparkSession, root: str) -> DataFrame:
    return lat.latest_releases(_catalog(spark, root, PICK), channel="stable")


def latest_by_version(spark: SparkSession, root: str) -> DataFrame:
    return lat.latest_by_version(_catalog(spark, root, PICK), channel="stable")


def excluded_internal_packages(spark: SparkSession, root: str) -> DataFrame:
    return lat.excluded_internal_packages(lat.latest_releases(_catalog(spark, root, PICK), channel="stable"))


def foreign_packages(spark: SparkSession, root: str) -> DataFrame:
    return rec.foreign_packages(_catalog(spark, root, PICK, shared=True), read_table(spark, root, "registries"))


def mirror_missing_roots(spark: SparkSession, root: str) -> DataFrame:
    """Both branches read only the ``core`` origin, so the catalog stays lazy:
    the origin filter then reaches each scan, where a shared checkpoint would
    write every origin's catalog to use one."""
    return rec.mirror_missing_roots(_catalog(spark, root, PICK), read_table(spark, root, "registries"))


def mirror_lag(spark: SparkSession, root: str) -> DataFrame:
    return rec.mirror_lag(_catalog(spark, root, PICK, shared=True), read_table(spark, root, "registries"))


def cross_registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return rec.cross_registry_conflicts(_catalog(spark, root, ["package_type", *DEPS], shared=True), read_table(spark, root, "registries"))


def dependency_edges(spark: SparkSession, root: str) -> DataFrame:
    return dep.dependency_edges(_catalog(spark, root, DEPS))


def dependency_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dependencies of the latest releases, also as a sorted text file in ``list``."""
    found = _written(dep.dependency_inventory(_catalog(spark, root, [*PICK, *DEPS])), f"{(out := _out(spark, out, 'inventory'))}/idents")
    sync.write_sorted_list(found, "ident", f"{out}/list")
    return found.orderBy("ident")


def dependency_closure(spark: SparkSession, root: str) -> DataFrame:
    edges = dep.dependency_edges(_catalog(spark, root, DEPS, shared=True))
    return dep.dependency_closure(edges.where(F.col("kind") == "runtime"))


def build_order_levels(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root, DEPS, shared=True)
    return dep.build_order_levels(catalog, dep.dependency_edges(catalog))


def dependents_per_release(spark: SparkSession, root: str) -> DataFrame:
    return dep.dependents_per_release(_catalog(spark, root, DEPS))


def approx_dependents(spark: SparkSession, root: str) -> DataFrame:
    return dep.approx_dependents(dep.dependency_edges(_catalog(spark, root, DEPS, shared=True)))


def missing_dependency_report(spark: SparkSession, root: str) -> DataFrame:
    return dep.missing_dependency_report(_catalog(spark, root, DEPS, shared=True))


def load_channel_listings(spark: SparkSession, root: str) -> DataFrame:
    return lst.load_channel_listings(read_table(spark, root, "listing_pages"))


def incomplete_listings(spark: SparkSession, root: str) -> DataFrame:
    return lst.incomplete_listings(read_table(spark, root, "listing_pages"))


def load_origin_listings(spark: SparkSession, root: str) -> DataFrame:
    return lst.load_origin_listings(read_table(spark, root, "listing_pages"))


def listing_detail_drift(spark: SparkSession, root: str) -> DataFrame:
    return rec.listing_detail_drift(read_table(spark, root, "listing_pages"), _catalog(spark, root, ["channels"]))


def parse_seed_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Idents of all seed lists; lines that are none are reported in ``malformed_lines``."""
    lines = read_table(spark, root, "seed_lines")
    seeds.malformed_seed_lines(lines).write.parquet(f"{_out(spark, out, 'seeds')}/malformed_lines")
    return seeds.parse_seed_lists(lines)


def scan_plan_names(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Names and targets of recipes; those without are reported in ``rejected_recipes``."""
    plans = read_table(spark, root, "plan_files")
    recipes.plan_rejects(plans).write.parquet(f"{_out(spark, out, 'recipes')}/rejected_recipes")
    return recipes.scan_plan_names(plans)


def base_plans(spark: SparkSession, root: str) -> DataFrame:
    return recipes.base_plans(read_table(spark, root, "plan_files"))


def read_key_revisions(spark: SparkSession, root: str) -> DataFrame:
    return keys.read_key_revisions(read_table(spark, root, "origin_keys"))


def artifact_inventory(spark: SparkSession, root: str) -> DataFrame:
    return art.artifact_inventory(read_table(spark, root, "artifacts"))


def artifact_checksums(spark: SparkSession, root: str) -> DataFrame:
    return art.artifact_checksums(read_table(spark, root, "artifacts"))


def artifact_dependencies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dependencies named inside artifacts; files that can't be read are reported in ``unreadable``.

    Every archive is opened once, for both.
    """
    out = _out(spark, out, "artifact-dependencies")
    scan = _written(art.scan_artifact_dependencies(read_table(spark, root, "artifacts")), f"{out}/scan")
    scan.where("error is not null").select("path", "file_name", "error").write.parquet(f"{out}/unreadable")
    return scan.where("error is null").drop("error")


def _registries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registries")


def mirror_sync_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Actions that bring each mirror in line, kept as ``actions`` beside ``unknown_dependencies``."""
    out = _out(spark, out, "sync-plan")
    sync.mirror_sync_plan(_catalog(spark, root, [*PICK, "tdeps"], shared=True), _registries(spark, root), on_foreign="demote").write(out)
    return spark.read.parquet(f"{out}/actions")


def mirror_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Bytes each mirror holds per target, in stable, and what the sync plan would add."""
    catalog = _catalog(spark, root, [*PICK, "tdeps", "size_bytes"], shared=True)
    registries = _registries(spark, root)
    actions = sync.mirror_sync_plan(catalog, registries, on_foreign="demote").actions
    return footprint.mirror_footprint(catalog, registries, actions)


def airgap_package_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What an empty mirror needs, also as one text file per target in ``lists``."""
    out = _out(spark, out, "airgap")
    lists = _written(sync.airgap_package_lists(_catalog(spark, root, PICK)), f"{out}/idents")
    sync.write_package_lists(lists, f"{out}/lists")
    return lists.orderBy("target", "ident")


def channel_move_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every seed list of the tables moved into ``stable`` of the upstream registry; ``unknown_idents`` name no release."""
    actions, unknown = sync.channel_move_plan(
        _catalog(spark, root, PICK, shared=True, registry="public"), read_table(spark, root, "seed_lines"), registry="public", list_name=None, channel="stable"
    )
    unknown.write.parquet(f"{_out(spark, out, 'channel-move')}/unknown_idents")
    return actions


def channel_rollback_plan(spark: SparkSession, root: str) -> DataFrame:
    """Actions that return each mirror's ``stable`` to what it held 30 days before the newest response."""
    return rollback.channel_rollback_plan(read_table(spark, root, "pkg_details"), _registries(spark, root))


def refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    base = recipes.base_plans(read_table(spark, root, "plan_files"))
    return sync.refresh_plan(base, _catalog(spark, root, PICK, shared=True, origin="core"), _registries(spark, root))


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary.catalog_summary(_catalog(spark, root, [*PICK, *cat.EDGE_COUNTS], shared=True), _registries(spark, root))


def resolve_seeds(spark: SparkSession, root: str) -> DataFrame:
    return sd.resolve_seeds(read_table(spark, root, "seed_lines"), _catalog(spark, root, PICK, shared=True, registry="public"))


def unresolved_seeds(spark: SparkSession, root: str) -> DataFrame:
    return sd.unresolved_seeds(read_table(spark, root, "seed_lines"), _catalog(spark, root, PICK, shared=True, registry="public"))


def seed_coverage(spark: SparkSession, root: str) -> DataFrame:
    return sd.seed_coverage(read_table(spark, root, "seed_lines"), _catalog(spark, root, PICK, shared=True, registry="public"))


def derive_seed_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Seed lists of the ``core`` origin, also as one text file per list and target in ``lists``."""
    out = _out(spark, out, "seed-lists")
    lists = _written(sd.derive_seed_lists(_catalog(spark, root, [*PICK, *DEPS], shared=True, registry="public")), f"{out}/packages")
    sd.write_seed_lists(lists, f"{out}/lists")
    return lists


def _manifest(spark: SparkSession, root: str, catalog: DataFrame | None = None) -> DataFrame:
    plans = recipes.scan_plan_names(read_table(spark, root, "plan_files"))
    if catalog is None:
        catalog = _catalog(spark, root, [*PICK, "tdeps"], shared=True, registry="public")
    manifest, _misses = bnd.bundle_manifest(plans, catalog)
    return manifest


def bundle_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Artifacts of an offline bundle, kept as ``manifest`` beside the ``unresolved_plans``."""
    out = _out(spark, out, "bundle-manifest")
    catalog = _catalog(spark, root, [*PICK, "tdeps"], shared=True, registry="public")
    bnd.save_manifest(*bnd.bundle_manifest(recipes.scan_plan_names(read_table(spark, root, "plan_files")), catalog), out)
    return spark.read.parquet(f"{out}/manifest")


def missing_artifacts(spark: SparkSession, root: str) -> DataFrame:
    return bnd.missing_artifacts(_manifest(spark, root), read_table(spark, root, "artifacts").select("path", "file_name"))


def bundle_size_estimate(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root, [*PICK, "tdeps", "size_bytes"], shared=True, registry="public")
    return bnd.bundle_size_estimate(_manifest(spark, root, catalog), catalog)


def storage_audit(spark: SparkSession, root: str) -> DataFrame:
    return bnd.storage_audit(_catalog(spark, root, [], shared=True, registry="public"), read_table(spark, root, "artifacts").select("path", "file_name"))


def artifact_catalog_verification(spark: SparkSession, root: str) -> DataFrame:
    artifacts = read_table(spark, root, "artifacts")
    scan = art.scan_artifact_dependencies(artifacts)
    return bnd.artifact_catalog_verification(scan, artifacts.select("path", "file_name"), _catalog(spark, root, ["tdeps"], shared=True, registry="public"))


def export_bundle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the recipe bundle to ``out`` (default: a new folder under the checkpoint folder)."""
    catalog = _catalog(spark, root, [*PICK, "tdeps"], shared=True, registry="public")
    out = out or fresh_dir(spark, "bundles")
    return bundles.export_bundle(
        _manifest(spark, root, catalog),
        read_table(spark, root, "artifacts"),
        keys.read_key_revisions(read_table(spark, root, "origin_keys")),
        out,
        stamp=bundles.bundle_stamp(catalog),
    )


def replicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return bundles.replicate_keys(
        keys.read_key_revisions(read_table(spark, root, "origin_keys")),
        _registries(spark, root),
        read_table(spark, root, "origins"),
    )


def upload_audit(spark: SparkSession, root: str) -> DataFrame:
    return aud.upload_audit(
        read_table(spark, root, "upload_requests"), _registries(spark, root),
        read_table(spark, root, "origins"), read_table(spark, root, "origin_keys"),
    )


def ingest_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Status of every upload request; the catalog after them is the ``snapshot``, refused ones are in ``rejects``."""
    out, catalog = _out(spark, out, "ingest"), _catalog(spark, root, ["channels"], shared=True)
    result, _added = chg.ingest_uploads(
        read_table(spark, root, "upload_requests"), _registries(spark, root),
        read_table(spark, root, "origins"), read_table(spark, root, "origin_keys"), catalog,
    )
    result = _written(result, f"{out}/requests")
    cat.write_snapshot(chg.ingested_snapshot(catalog, chg.accepted_rows(result)), f"{out}/snapshot")
    result.where("status = 'rejected'").select("upload_id", "registry", "ident", "target", "violations").write.parquet(f"{out}/rejects")
    return result.select("upload_id", "registry", "ident", "target", "status")


def effective_roles(spark: SparkSession, root: str) -> DataFrame:
    return aud.effective_roles(read_table(spark, root, "origin_members"))


def permission_audit(spark: SparkSession, root: str) -> DataFrame:
    return aud.permission_audit(read_table(spark, root, "origin_members"), read_table(spark, root, "role_grants"))


def visibility_audit(spark: SparkSession, root: str) -> DataFrame:
    return aud.visibility_audit(
        _catalog(spark, root, ["visibility"], shared=True), read_table(spark, root, "origins"), read_table(spark, root, "origin_members")
    )


def key_rotation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Key age measured at the newest key time found in the tables."""
    revisions = keys.read_key_revisions(read_table(spark, root, "origin_keys"))
    as_of = revisions.agg(F.max("created_at")).first()[0]
    return aud.key_rotation_audit(read_table(spark, root, "origins"), revisions, as_of)


def apply_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every mirror's snapshot after its sync plan (foreign packages demoted), written as ``snapshot``."""
    catalog = _catalog(spark, root, [*PICK, "tdeps"], shared=True)
    registries = _registries(spark, root)
    plan = sync.mirror_sync_plan(catalog, registries, on_foreign="demote")
    pairs = mirror_pairs(registries)
    mirrors = catalog.join(pairs.select("registry"), "registry", "left_semi").select("registry", "ident", "target", "channels")
    return _written(chg.apply_actions(mirrors, plan.actions), f"{_out(spark, out, 'applied')}/snapshot")


def release_cadence(spark: SparkSession, root: str) -> DataFrame:
    return cad.release_cadence(_catalog(spark, root, ["release_num"], shared=True, registry="public"))


def _stream_path(root: str, table: str) -> str:
    """A path that a stream can open whether the table is one file or a folder of files.

    A stream reads plain paths as folders only; a pattern, here one that fits just the
    table's name, is resolved to what exists.
    """
    return f"{table_path(root, table)[:-1]}[t]"


def incremental_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the sync stream over the detail table to the end and return the mirrors' snapshot."""
    out = out or fresh_dir(spark, "incremental-sync")
    query = stream_sync.incremental_sync(
        spark, _stream_path(root, "pkg_details"), _registries(spark, root), f"{out}/out", f"{out}/checkpoint",
    )
    query.awaitTermination()
    return stream_sync.current_snapshot(spark, f"{out}/out")


def streaming_upload_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the upload-audit stream to the end and return the violation table."""
    out = out or fresh_dir(spark, "upload-audit")
    query = stream_uploads.streaming_upload_audit(
        spark, _stream_path(root, "upload_requests"), _registries(spark, root),
        read_table(spark, root, "origins"), read_table(spark, root, "origin_keys"),
        f"{out}/violations", f"{out}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/violations")


def release_promotion_delay(spark: SparkSession, root: str) -> DataFrame:
    return promo.release_promotion_delay(det.typed_details(read_table(spark, root, "pkg_details")))


def dependency_path(spark: SparkSession, root: str) -> DataFrame:
    """One shortest path from the upstream release with the most dependencies to all that it reaches."""
    edges = dep.dependency_edges(_catalog(spark, root, DEPS, registry="public")).where(F.col("kind") == "runtime")
    work_dir(spark)
    edges = edges.select("registry", "target", "ident", "dep_ident").checkpoint()
    paths = dep.dependency_closure(edges, dep.most_dependent_release(edges), paths=True)
    return paths.select("ident", "target", "dep_ident", "depth", "path")


def superseded_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return dep.superseded_dependencies(_catalog(spark, root, [*PICK, *DEPS]))


def seed_bundle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Artifacts that seed lists need; lines that match no release are reported in ``unmatched_seeds``."""
    bundle, unmatched = bnd.seed_bundle(
        read_table(spark, root, "seed_lines"), _catalog(spark, root, [*PICK, "tdeps"], shared=True, registry="public"),
        read_table(spark, root, "artifacts"),
    )
    unmatched.write.parquet(f"{_out(spark, out, 'seed-bundle')}/unmatched_seeds")
    return bundle


def source_tree_packages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Packages of several source trees; recipes without a usable name are reported in ``rejected_recipes``."""
    packages, rejects = recipes.source_tree_packages(read_table(spark, root, "plan_files"))
    rejects.write.parquet(f"{_out(spark, out, 'source-trees')}/rejected_recipes")
    return packages


def sync_preflight(spark: SparkSession, root: str) -> DataFrame:
    """Uploads of the sync plan (foreign packages demoted) that mirrors would refuse."""
    catalog = _catalog(spark, root, [*PICK, "tdeps", "size_bytes"], shared=True)
    registries = _registries(spark, root)
    actions = sync.mirror_sync_plan(catalog, registries, on_foreign="demote").actions.checkpoint()
    return preflight.sync_preflight(actions, catalog, registries, read_table(spark, root, "origin_keys"))


def crawl_to_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load a crawl's answers; releases, unusable answers and incomplete listings are written below ``out``."""
    out = out or fresh_dir(spark, "crawl")
    saved = read_table(spark, root, "saved_responses")
    responses.unusable_responses(saved).write.parquet(f"{out}/unusable_responses")
    responses.crawled_releases(saved).write.parquet(f"{out}/releases")
    responses.crawled_listings(saved).write.parquet(f"{out}/listings")
    listings = spark.read.parquet(f"{out}/listings")
    responses.incomplete_crawls(listings).write.parquet(f"{out}/incomplete_listings")
    return responses.crawl_to_catalog(listings, spark.read.parquet(f"{out}/releases"))


def collect_origin_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Collect listed public keys; intact ones become ``<out>/keys/<registry>/<origin>-<revision>.pub`` files."""
    out = out or fresh_dir(spark, "origin-keys")
    saved = read_table(spark, root, "saved_responses")
    responses.unusable_responses(saved.where(F.col("path").rlike(responses.KEYS_PATH))).write.parquet(f"{out}/unusable_listings")
    responses.collect_origin_keys(saved).write.parquet(f"{out}/revisions")
    found = spark.read.parquet(f"{out}/revisions")
    bundles.write_key_files(found, f"{out}/keys")
    return found


def bulk_upload(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upload every stored artifact into a mirror; the mirror's next tables are written below ``out``."""
    out = out or fresh_dir(spark, "bulk-upload")
    catalog = _catalog(spark, root, ["release_num", "channels"], shared=True, registry="airgap-1")
    chg.bulk_upload(art.artifact_names(read_table(spark, root, "artifacts")), catalog, read_table(spark, root, "origins")).write.parquet(f"{out}/uploads")
    uploads = spark.read.parquet(f"{out}/uploads")
    chg.save_bulk_upload(uploads, catalog, out)
    return uploads
