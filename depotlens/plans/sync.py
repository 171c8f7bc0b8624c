"""Planning channel syncs, moves and refreshes as action tables.

An action row is (registry, phase, action, ident, target, channel) with
phase 1 ``demote``, 2 ``upload`` (into ``unstable``) and 3 ``promote`` for a
sync.  Plans cover every mirror in one job; nothing loops on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import DEFAULT_SYNC_TARGETS, ident_text
from depotlens.operators.latest import in_scope, latest_releases, pick_latest, promotable
from depotlens.operators.reconcile import foreign_packages, mirror_pairs
from depotlens.sources.seeds import parse_seed_lists
from depotlens.tables import saved, write_named_lists

ACTION_COLUMNS = ["registry", "phase", "action", "ident", "target", "channel"]


@dataclass
class SyncPlan:
    """A sync plan with what it could not do.

    ``actions``: the action table.  ``unknown_dependencies``: run-time
    dependencies upstream does not hold for the root's target (reported, not
    uploaded).  ``failures``: mirrors left out because they hold foreign
    packages and ``on_foreign`` is ``fail``.  ``unresolved``: preset entries
    that resolve to no release.
    """

    actions: DataFrame
    unknown_dependencies: DataFrame
    failures: DataFrame
    unresolved: DataFrame | None = None

    def write(self, path: str, mode: str = "errorifexists") -> None:
        """Write the run's tables as Parquet under ``path`` (one folder per run)."""
        self.actions.write.mode(mode).parquet(f"{path}/actions")
        self.unknown_dependencies.write.mode(mode).parquet(f"{path}/unknown_dependencies")
        self.failures.write.mode(mode).parquet(f"{path}/failures")
        if self.unresolved is not None:
            self.unresolved.write.mode(mode).parquet(f"{path}/unresolved")


def action_rows(df: DataFrame, phase: int, action: str, channel: F.Column | str) -> DataFrame:
    ch = F.lit(channel) if isinstance(channel, str) else channel
    return df.select("registry", F.lit(phase).alias("phase"), F.lit(action).alias("action"), "ident", "target", ch.alias("channel"))


def upload_with_dependencies(roots: DataFrame, catalog: DataFrame, channel: str) -> tuple[DataFrame, DataFrame]:
    """Upload rows for roots and their run-time deps, promote rows for roots, and unknown deps.

    ``roots`` has (registry, upstream, ident, target, tdeps).  A dependency
    takes its root's target and must be in upstream's catalog for it.
    Dependencies are de-duplicated per mirror before they meet the catalog,
    so a base library named by every root is joined once.
    """
    deps = (
        roots.select("registry", "upstream", "target", F.explode("tdeps").alias("d"))
        .select("registry", "upstream", "target", ident_text("d.origin", "d.name", "d.version", "d.release").alias("ident"))
        .where(F.col("ident").isNotNull())
        .distinct()
    )
    held = catalog.select(F.col("registry").alias("upstream"), "ident", "target").distinct()
    known = deps.join(held, ["upstream", "ident", "target"], "left_semi")
    unknown = deps.join(held, ["upstream", "ident", "target"], "left_anti")
    uploads = roots.select("registry", "ident", "target").unionByName(known.select("registry", "ident", "target")).distinct()
    return (
        action_rows(uploads, 2, "upload", "unstable").unionByName(action_rows(roots, 3, "promote", channel)),
        unknown.select("registry", "upstream", "ident", "target"),
    )


def uploadable_rows(actions: DataFrame, catalog: DataFrame, registries: DataFrame) -> DataFrame:
    """(registry, ident, target) of the plan's uploads that the registry's upstream holds.

    Only the upload rows meet the upstream catalog, so the work follows the
    size of the plan, not the upstream catalog times the number of mirrors.
    """
    uploads = actions.where(F.col("action") == "upload").select("registry", "ident", "target").distinct()
    held = catalog.select(F.col("registry").alias("upstream"), "ident", "target")
    return (
        uploads.join(mirror_pairs(registries), "registry")
        .join(held, ["upstream", "ident", "target"], "left_semi")
        .select("registry", "ident", "target")
    )


def missing_roots(
    catalog: DataFrame, registries: DataFrame, origins: Sequence[str] | None, channel: str, targets: Sequence[str] | None
) -> DataFrame:
    """Latest promotable upstream releases that each mirror's channel lacks, with their run-time dependencies.

    All that decides about a release are the rows of its own package.
    """
    latest = pick_latest(
        in_scope(catalog, channel=channel, origins=origins, targets=targets),
        carry=("release", "package_type", "tdeps"),
    )
    roots = promotable(latest).withColumnRenamed("registry", "upstream").join(mirror_pairs(registries), "upstream")
    held = in_scope(catalog, channel=channel, origins=origins).select("registry", "ident").distinct()
    return roots.join(held, ["registry", "ident"], "left_anti")


def mirror_sync_plan(
    catalog: DataFrame,
    registries: DataFrame,
    origins: Sequence[str] | None = ("core",),
    channel: str = "stable",
    targets: Sequence[str] | None = tuple(DEFAULT_SYNC_TARGETS),
    on_foreign: str = "fail",
) -> SyncPlan:
    """Demote foreign, upload missing roots with dependencies, promote the roots.

    With ``on_foreign="fail"`` a mirror holding foreign packages gets no
    actions and a failure row instead; with ``"demote"`` they are demoted
    from the channel first.  Exclusion rules pick the roots only:
    dependencies come along whatever they are.
    """
    if on_foreign not in ("fail", "demote"):
        raise ValueError("on_foreign must be 'fail' or 'demote'")
    foreign = foreign_packages(catalog, registries, channel=channel, origins=origins, targets=targets)
    roots = missing_roots(catalog, registries, origins, channel, targets)
    moves, unknown = upload_with_dependencies(roots, catalog, channel)
    demotes = action_rows(foreign, 1, "demote", channel)
    actions = demotes.unionByName(moves)
    failures = foreign.groupBy("registry").agg(F.count("*").alias("foreign_packages"))
    if on_foreign == "fail":
        actions = actions.join(failures.select("registry"), "registry", "left_anti")
    else:
        failures = failures.limit(0)
    return SyncPlan(actions.select(*ACTION_COLUMNS), unknown, failures)


def preset_sync_plan(
    catalog: DataFrame,
    registries: DataFrame,
    presets: DataFrame,
    preset: str,
    channel: str = "stable",
) -> SyncPlan:
    """Sync from a named preset of per-target ``origin/name`` entries.

    ``presets`` has (preset, target, entry).  An unknown preset name is an
    error.  No foreign check, demotion, exclusion or test of what the mirror
    holds: upload the picks and their run-time deps, promote the picks.
    """
    chosen = presets.where(F.col("preset") == preset)
    if chosen.isEmpty():
        raise KeyError(f"unknown preset: {preset}")
    entries = chosen.select(
        "target",
        F.split_part("entry", F.lit("/"), F.lit(1)).alias("origin"),
        F.split_part("entry", F.lit("/"), F.lit(2)).alias("name"),
        "entry",
    ).distinct()
    pairs = mirror_pairs(registries)
    picks = pick_latest(in_scope(catalog, channel=channel), carry=("release", "tdeps")).withColumnRenamed(
        "registry", "upstream"
    )
    upstreams = pairs.select("upstream").distinct()
    # Every table of the plan starts from these few rows.
    resolved = saved(
        picks.join(upstreams, "upstream", "left_semi")
        .join(entries, ["origin", "name", "target"], "right"),
        "preset-picks",
    )
    unresolved = entries.join(
        resolved.where(F.col("ident").isNotNull()).select("target", "entry"), ["target", "entry"], "left_anti"
    )
    roots = resolved.where(F.col("ident").isNotNull()).join(pairs, "upstream")
    moves, unknown = upload_with_dependencies(roots, catalog, channel)
    failures = registries.limit(0).select("registry", F.lit(0).cast("long").alias("foreign_packages"))
    return SyncPlan(moves.select(*ACTION_COLUMNS), unknown, failures, unresolved)


def presets_from_mapping(spark, presets: Mapping[str, Mapping[str, Sequence[str]]]) -> DataFrame:
    """A presets table from ``{name: {target: ["origin/name", ...]}}``."""
    rows = [(p, t, e) for p, m in presets.items() for t, es in m.items() for e in es]
    return spark.createDataFrame(rows, "preset string, target string, entry string")


def airgap_package_lists(
    catalog: DataFrame,
    origins: Sequence[str] | None = ("core",),
    channel: str = "stable",
    targets: Sequence[str] | None = tuple(DEFAULT_SYNC_TARGETS),
    upstream: str = "public",
) -> DataFrame:
    """Per target, the sorted idents an empty mirror would need (latest, not excluded)."""
    latest = latest_releases(catalog, channel=channel, origins=origins, targets=targets, registries=[upstream])
    return promotable(latest).select("target", "ident").distinct().orderBy("target", "ident")


def write_package_lists(lists: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One text file ``package_list_<target>.txt`` per target, with sorted idents; see :func:`write_named_lists`."""
    file = F.concat(F.lit("package_list_"), "target", F.lit(".txt"))
    write_named_lists(lists.select(file.alias("file"), F.col("ident").alias("value")), path, mode)


def write_sorted_list(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """One newline-terminated text file sorted by ``column`` bytes.

    One file means that one task sorts and writes it; it spills to disk if needed.
    """
    df.select(F.col(column).alias("value")).orderBy("value").coalesce(1).write.mode(mode).text(path)


def resolve_move_idents(catalog: DataFrame, seeds: DataFrame) -> DataFrame:
    """(seed, registry, ident, target) for every release a listed seed names.

    A full ident names itself in every target the catalog has it; a partial
    one the latest release of its origin and name (and version, when given)
    in any channel, per target.  ``seed`` is the seed's parts joined by
    ``/``, one value per distinct seed.
    """
    keys = seeds.select(
        F.concat_ws("/", "origin", "name", "version", "release").alias("seed"),
        F.col("origin").alias("k_origin"), F.col("name").alias("k_name"),
        F.col("version").alias("k_version"), F.col("release").alias("k_release"),
    ).distinct()
    full = keys.where(F.col("k_release").isNotNull()).select(
        "seed", ident_text("k_origin", "k_name", "k_version", "k_release").alias("ident")
    )
    full_hits = full.join(catalog.select("registry", "ident", "target"), "ident")
    any_channel = pick_latest(catalog, keys=["registry", "origin", "name", "target"])
    by_version = pick_latest(catalog, keys=["registry", "origin", "name", "target", "version"])
    plain = (
        keys.where(F.col("k_release").isNull() & F.col("k_version").isNull())
        .join(any_channel, (F.col("k_origin") == F.col("origin")) & (F.col("k_name") == F.col("name")))
    )
    versioned = (
        keys.where(F.col("k_release").isNull() & F.col("k_version").isNotNull())
        .join(
            by_version,
            (F.col("k_origin") == F.col("origin")) & (F.col("k_name") == F.col("name"))
            & (F.col("k_version") == F.col("version")),
        )
    )
    cols = ["seed", "registry", "ident", "target"]
    return full_hits.select(*cols).unionByName(plain.select(*cols)).unionByName(versioned.select(*cols))


def channel_move_plan(
    catalog: DataFrame, seed_lines: DataFrame, registry: str, list_name: str | None, channel: str
) -> tuple[DataFrame, DataFrame]:
    """Move listed releases into ``channel``; returns (actions, unknown seeds).

    Phase 1 demotes each release from every channel but ``unstable`` (the
    destination included); phase 2 promotes it to the destination.  Seeds
    naming nothing in the registry are reported and skipped; repeated lines
    give one set of rows.  ``list_name=None`` takes every list.
    """
    seeds = parse_seed_lists(seed_lines)
    if list_name is not None:
        seeds = seeds.where(F.col("list_name") == list_name)
    scoped = in_scope(catalog, registries=[registry])
    found = resolve_move_idents(scoped, seeds)
    rows = (
        found.select("registry", "ident", "target").distinct()
        .join(scoped.select("registry", "ident", "target", "channels"), ["registry", "ident", "target"])
    )
    demotes = rows.select(
        "registry", "ident", "target", F.explode(F.array_remove("channels", "unstable")).alias("channel")
    )
    actions = action_rows(demotes, 1, "demote", F.col("channel")).unionByName(action_rows(rows, 2, "promote", channel))
    unknown = (
        seeds.select(F.concat_ws("/", "origin", "name", "version", "release").alias("seed"))
        .distinct()
        .join(found.select("seed"), "seed", "left_anti")
    )
    return actions.select(*ACTION_COLUMNS), unknown


def refresh_plan(
    base: DataFrame, catalog: DataFrame, registries: DataFrame, origin: str = "core", channel: str = "stable"
) -> DataFrame:
    """Upload and promote base packages newer upstream than in each mirror, no dependencies.

    ``base`` has (name, target) of the recipes to refresh.  Kept when the
    mirror has no pick or upstream's release number is strictly greater
    (null lower); versions are ignored.
    """
    asked = base.select("name", "target").distinct()
    latest = latest_releases(catalog, channel=channel, origins=[origin]).join(asked, ["name", "target"], "left_semi")
    up = latest.select(
        F.col("registry").alias("upstream"), "origin", "name", "target", "ident", F.col("release_num").alias("u_num")
    ).join(mirror_pairs(registries), "upstream")
    mine = latest.select("registry", "origin", "name", "target", F.lit(True).alias("has_pick"), F.col("release_num").alias("m_num"))
    j = up.join(mine, ["registry", "origin", "name", "target"], "left")
    newer = F.col("has_pick").isNull() | (
        F.col("u_num").isNotNull() & (F.col("m_num").isNull() | (F.col("u_num") > F.col("m_num")))
    )
    kept = j.where(newer).select("registry", "ident", "target").distinct()
    return action_rows(kept, 1, "upload", "unstable").unionByName(action_rows(kept, 2, "promote", channel))
