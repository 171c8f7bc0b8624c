"""Mirror against upstream: foreign and missing packages, lag and conflicts.

Every mirror is compared with its own upstream, all in one job: the small
``registries`` table maps each mirror to its upstream and is joined in, so no
loop over mirrors runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import DEFAULT_SYNC_TARGETS, packed_idents, release_time
from depotlens.operators.latest import in_scope, latest_releases, promotable
from depotlens.tables import broadcast_if_small


def mirror_pairs(registries: DataFrame) -> DataFrame:
    """(registry, upstream) for every mirror; a fixed-size dimension, broadcast when small."""
    pairs = registries.where((F.col("role") == "mirror") & F.col("upstream").isNotNull())
    return broadcast_if_small(pairs.select("registry", "upstream").distinct())


def foreign_packages(
    catalog: DataFrame,
    registries: DataFrame,
    channel: str = "stable",
    origins: Sequence[str] | None = None,
    targets: Sequence[str] | None = None,
) -> DataFrame:
    """Releases a mirror holds in ``channel`` that upstream's ``channel`` lacks.

    Any release of upstream's channel counts, not just its latest; idents
    compare as text and ignore target.  An anti join, so repeated rows of
    the mirror are kept as they are.
    """
    scoped = in_scope(catalog, channel=channel, origins=origins, targets=targets)
    held = scoped.select("registry", "ident", "target").join(mirror_pairs(registries), "registry")
    upstream_idents = (
        in_scope(catalog, channel=channel, origins=origins)
        .select(F.col("registry").alias("upstream"), "ident")
        .distinct()
    )
    return held.join(upstream_idents, ["upstream", "ident"], "left_anti").select(
        "registry", "upstream", F.lit(channel).alias("channel"), "ident", "target"
    )


def mirror_missing_roots(
    catalog: DataFrame,
    registries: DataFrame,
    origins: Sequence[str] | None = ("core",),
    channel: str = "stable",
    targets: Sequence[str] | None = tuple(DEFAULT_SYNC_TARGETS),
    carry_latest: DataFrame | None = None,
) -> DataFrame:
    """Per mirror and target, upstream's latest packages that the mirror's channel lacks.

    Exclusion rules run after the latest pick.  A release the mirror holds
    only in another channel counts as missing.  ``origins`` or ``targets``
    of None mean all.
    """
    latest = carry_latest
    if latest is None:
        latest = latest_releases(catalog, channel=channel, origins=origins, targets=targets)
    roots = promotable(latest).withColumnRenamed("registry", "upstream").join(
        mirror_pairs(registries), "upstream"
    )
    held = in_scope(catalog, channel=channel, origins=origins).select("registry", "ident").distinct()
    return roots.join(held, ["registry", "ident"], "left_anti").select(
        "registry", "target", "ident", "origin", "name"
    )


def mirror_lag(catalog: DataFrame, registries: DataFrame, channel: str = "stable") -> DataFrame:
    """How far each mirror's channel trails upstream, per origin and target."""
    latest = latest_releases(catalog, channel=channel)
    up = latest.select(
        F.col("registry").alias("upstream"), "origin", "name", "target",
        F.col("ident").alias("u_ident"), F.col("release_num").alias("u_num"), F.col("release").alias("u_rel"),
    ).join(mirror_pairs(registries), "upstream")
    mine = latest.select(
        "registry", "origin", "name", "target",
        F.col("ident").alias("m_ident"), F.col("release_num").alias("m_num"), F.col("release").alias("m_rel"),
    )
    both = up.join(mine, ["registry", "origin", "name", "target"], "left")
    u_lower_or_null = F.col("m_num").isNull() & F.col("u_num").isNotNull()
    behind = F.col("m_ident").isNull() | u_lower_or_null | (F.col("m_num") < F.col("u_num"))
    ahead = F.col("m_ident").isNotNull() & (
        (F.col("u_num").isNull() & F.col("m_num").isNotNull()) | (F.col("m_num") > F.col("u_num"))
    )
    u_time, m_time = release_time("u_rel"), release_time("m_rel")
    days = F.floor((F.unix_seconds(u_time) - F.unix_seconds(m_time)) / 86400)
    lag_days = F.when(behind & F.col("m_ident").isNotNull() & u_time.isNotNull() & m_time.isNotNull(), days)
    return both.groupBy("registry", "origin", "target").agg(
        F.count("*").alias("packages"),
        F.count_if(F.col("m_ident") == F.col("u_ident")).alias("current"),
        F.count_if(behind).alias("behind"),
        F.count_if(ahead).alias("ahead"),
        F.max(lag_days).cast("long").alias("max_days_behind"),
    )


def cross_registry_conflicts(catalog: DataFrame, registries: DataFrame) -> DataFrame:
    """Releases a mirror and its upstream both hold but describe differently.

    Lists compare as ordered lists; null equals only null.  Channels are not
    compared.  The join key is a single release, so it is not skewed.  Lists
    are compared as packed text, and only upstreams' rows meet the mirrors'.
    """
    fields = ["package_type", "tdeps", "build_tdeps"]
    pairs = mirror_pairs(registries)
    rows = catalog.select("registry", "ident", "target", "package_type", *[packed_idents(f).alias(f) for f in fields[1:]])
    mine = rows.join(pairs, "registry")
    theirs = rows.withColumnsRenamed({"registry": "upstream"} | {f: f"u_{f}" for f in fields}).join(
        F.broadcast(pairs.select("upstream").distinct()), "upstream", "left_semi"
    )
    both = mine.join(theirs, ["upstream", "ident", "target"])
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"u_{f}")), F.lit(f)) for f in fields])
    )
    return both.select("registry", "ident", "target", F.explode(differing).alias("field"))


def listing_detail_drift(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Channel membership that complete listings and detail responses disagree on.

    Detail rows count only for (registry, origin, channel) scopes with a
    complete listing, empty listings included.  Both sides are tagged and
    unioned, then grouped once, instead of a full outer join.
    """
    from depotlens.sources.listings import listing_status, load_channel_listings

    listing_side = (
        load_channel_listings(pages).where(F.col("channel").isNotNull())
        .select("registry", "channel", "ident", F.lit(True).alias("in_listing"), F.lit(False).alias("in_detail"))
    )
    scopes = broadcast_if_small(
        listing_status(pages).where(F.col("complete") & F.col("channel").isNotNull())
        .select("registry", "origin", "channel").distinct()
    )
    detail_side = (
        catalog.select("registry", "origin", "ident", F.explode("channels").alias("channel"))
        .join(scopes, ["registry", "origin", "channel"], "left_semi")
        .select("registry", "channel", "ident", F.lit(False).alias("in_listing"), F.lit(True).alias("in_detail"))
    )
    sides = listing_side.unionByName(detail_side).groupBy("registry", "channel", "ident").agg(
        F.bool_or("in_listing").alias("l"), F.bool_or("in_detail").alias("d")
    )
    return sides.where(F.col("l") != F.col("d")).select(
        "registry", "channel", "ident",
        F.when(F.col("l"), F.lit("listing_only")).otherwise(F.lit("detail_only")).alias("side"),
    )
