"""Resolving seed-list idents against a catalog, and deriving seed lists from one.

Seeds are resolved per distinct seed key, not per line: a list repeats the
same base packages many times, so the catalog joins see each key once and
the per-line results come from a join back on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import ident_text
from depotlens.operators.dependencies import tagged_entries
from depotlens.operators.latest import in_scope, latest_releases, release_order
from depotlens.sources.seeds import classified_lines
from depotlens.tables import write_named_lists

SEED_KEY = ["origin", "name", "version", "release", "target", "channel"]


def latest_per_channel(catalog: DataFrame, with_version: bool) -> DataFrame:
    """Latest release per origin, name, target and channel (and version when asked).

    One aggregation over the exploded channels gives the latest pick of every
    channel at once; partial aggregation keeps a hot package off one task.
    """
    keys = ["origin", "name", "target", "channel"] + (["version"] if with_version else [])
    order = release_order()
    exploded = catalog.select(
        "origin", "name", "target", "version", "release_num", "ident", F.explode("channels").alias("channel")
    )
    return exploded.groupBy(*keys).agg(
        F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])).alias("best")
    ).select(*keys, F.col("best._o2").alias("ident"))


def resolve_seed_keys(seeds: DataFrame, catalog: DataFrame, registry: str = "public") -> DataFrame:
    """Each distinct seed key with the ident it resolves to (null when none).

    A full ident (version and release set) matches itself for the seed's
    target in any channel.  A partial ident becomes the latest pick in the
    seed's channel and target, restricted to its version when one is set.
    """
    scoped = in_scope(catalog, registries=[registry])
    keys = seeds.select(*SEED_KEY).distinct()
    full = keys.where(F.col("release").isNotNull())
    partial = keys.where(F.col("release").isNull() & F.col("version").isNull())
    versioned = keys.where(F.col("release").isNull() & F.col("version").isNotNull())

    held = scoped.select(F.col("ident").alias("cand"), "target").distinct().withColumn("hit", F.lit(True))
    full_out = (
        full.withColumn("cand", ident_text())
        .join(held, ["cand", "target"], "left")
        .select(*SEED_KEY, F.when(F.col("hit"), F.col("cand")).alias("ident"))
    )

    by_channel = latest_per_channel(scoped, with_version=False)
    partial_out = partial.join(by_channel, ["origin", "name", "target", "channel"], "left")
    by_version = latest_per_channel(scoped, with_version=True)
    versioned_out = versioned.join(by_version, ["origin", "name", "target", "channel", "version"], "left")
    cols = [*SEED_KEY, "ident"]
    return full_out.select(*cols).unionByName(partial_out.select(*cols)).unionByName(versioned_out.select(*cols))


def seed_resolution(lines: DataFrame, catalog: DataFrame, registry: str = "public") -> DataFrame:
    """Every parsed seed line with the ident it resolves to (null when none)."""
    parsed = classified_lines(lines).where(F.col("kind") == "ident")
    resolved = resolve_seed_keys(parsed, catalog, registry)
    r = resolved.select(*[F.col(k).alias(f"r_{k}") for k in SEED_KEY], "ident")
    cond = None
    for k in SEED_KEY:
        c = parsed[k].eqNullSafe(r[f"r_{k}"])
        cond = c if cond is None else cond & c
    return parsed.join(r, cond, "left").select(
        "line_id", "file_name", "list_name", "target", "channel", "origin", "name", "version", "release", "ident"
    )


def resolve_seeds(lines: DataFrame, catalog: DataFrame, registry: str = "public") -> DataFrame:
    """One row per distinct (list_name, target, channel, ident) resolved."""
    return (
        seed_resolution(lines, catalog, registry)
        .where(F.col("ident").isNotNull())
        .select("list_name", "target", "channel", "ident", "origin", "name")
        .distinct()
    )


def unresolved_seeds(lines: DataFrame, catalog: DataFrame, registry: str = "public") -> DataFrame:
    """Parsed seed lines that match no release; repeated lines give a row each."""
    return seed_resolution(lines, catalog, registry).where(F.col("ident").isNull()).select(
        "line_id", "list_name", "target", "channel",
        F.concat_ws("/", "origin", "name", "version", "release").alias("seed"),
    )


def seed_coverage(lines: DataFrame, catalog: DataFrame, registry: str = "public") -> DataFrame:
    """Per seed-list file: lines, skipped, malformed, resolved, unresolved and repeated."""
    classified = classified_lines(lines)
    counts = classified.groupBy("file_name").agg(
        F.first("list_name").alias("list_name"),
        F.first("target").alias("target"),
        F.first("channel").alias("channel"),
        F.count("*").alias("lines"),
        F.count_if(F.col("kind") == "skipped").alias("skipped"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"),
    )
    resolution = seed_resolution(lines, catalog, registry).groupBy("file_name").agg(
        F.count_if(F.col("ident").isNotNull()).alias("resolved"),
        F.count_if(F.col("ident").isNull()).alias("unresolved"),
    )
    repeated = (
        classified.groupBy("file_name", "text").agg(F.count("*").alias("n"))
        .groupBy("file_name").agg(F.sum(F.col("n") - 1).alias("repeated"))
    )
    return (
        counts.join(resolution, "file_name", "left").join(repeated, "file_name", "left")
        .select(
            "file_name", "list_name", "target", "channel", "lines", "skipped", "malformed",
            F.coalesce("resolved", F.lit(0)).alias("resolved"),
            F.coalesce("unresolved", F.lit(0)).alias("unresolved"),
            F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
        )
    )


def derive_seed_lists(catalog: DataFrame, registry: str = "public", origin: str = "core", channel: str = "stable") -> DataFrame:
    """Per target, the 'full' list of an origin and the 'deps' list of its needed names.

    'full' holds every name with a latest release of the origin in the
    channel; 'deps' those names whose latest release some latest release (of
    any origin, same channel and target) needs at run or build time.
    """
    scoped = in_scope(catalog, registries=[registry])
    latest_all = latest_releases(scoped, channel=channel)
    mine = latest_all.where(F.col("origin") == origin)
    full = mine.select(F.lit("full").alias("list_name"), "target", "origin", "name")
    lists = latest_all.select("registry", "ident", "target").join(
        scoped.select("registry", "ident", "target", "tdeps", "build_tdeps"), ["registry", "ident", "target"]
    )
    needed = tagged_entries(lists).select("target", F.col("dep_ident").alias("ident")).distinct()
    deps = mine.join(needed, ["target", "ident"], "left_semi").select(
        F.lit("deps").alias("list_name"), "target", "origin", "name"
    )
    return full.unionByName(deps)


def write_seed_lists(lists: DataFrame, path: str, channel: str = "stable", mode: str = "errorifexists") -> None:
    """One newline-terminated file per list and target, named ``<origin>_<list>_<target>_<channel>``.

    :func:`depotlens.sources.files.read_seed_files` reads them back.
    """
    named = lists.select(
        F.concat_ws("_", "origin", "list_name", "target", F.lit(channel)).alias("file"),
        F.concat_ws("/", "origin", "name").alias("value"),
    )
    write_named_lists(named, path, mode)
