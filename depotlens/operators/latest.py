"""Latest release per package, by release time or by version number.

"Latest" is an aggregation (``max`` over an ordering struct) rather than a
ranking window.  Aggregation buffers combine map-side, so a package with a
third of all releases is reduced within each input partition before the
shuffle and never sits whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import exclusion_reason, packed_idents, unpacked_idents, version_key

PACKAGE_KEY = ["registry", "origin", "name", "target"]
LATEST_COLUMNS = ["registry", "origin", "name", "target", "ident", "version", "release", "release_num", "package_type"]


def in_scope(
    catalog: DataFrame,
    channel: str | None = None,
    origins: Sequence[str] | None = None,
    targets: Sequence[str] | None = None,
    registries: Sequence[str] | None = None,
) -> DataFrame:
    """Restrict a catalog to a channel, origins, targets and registries (None: all)."""
    out = catalog
    if registries is not None:
        out = out.where(F.col("registry").isin(list(registries)))
    if origins is not None:
        out = out.where(F.col("origin").isin(list(origins)))
    if targets is not None:
        out = out.where(F.col("target").isin(list(targets)))
    if channel is not None:
        out = out.where(F.array_contains("channels", channel))
    return out


def release_order() -> list[F.Column]:
    """Default order: release number (null lowest), then version bytes, then ident."""
    return [F.col("release_num"), F.col("version"), F.col("ident")]


def pick_latest(
    catalog: DataFrame,
    keys: Sequence[str] = PACKAGE_KEY,
    carry: Sequence[str] = ("release", "package_type"),
    order: Sequence[F.Column] | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest row by ``order``, with ``carry`` columns."""
    order = list(order) if order is not None else release_order()
    names = [f"_o{i}" for i in range(len(order))]
    fields = [o.alias(n) for o, n in zip(order, names)]
    payload = [c for c in ["ident", "version", "release_num", *carry] if c not in keys]
    payload = list(dict.fromkeys(payload))
    lists = {"tdeps", "build_tdeps"}
    best = F.max(F.struct(*fields, *[packed_idents(c).alias(c) if c in lists else F.col(c) for c in payload])).alias("best")
    return catalog.groupBy(*keys).agg(best).select(
        *keys, *[(unpacked_idents(f"best.{c}") if c in lists else F.col(f"best.{c}")).alias(c) for c in payload]
    )


def latest_releases(catalog: DataFrame, channel: str | None = "stable", **scope) -> DataFrame:
    """Latest release of every package per registry and target in ``channel``.

    ``channel=None`` means any channel.  Names compare exactly.
    """
    picked = pick_latest(in_scope(catalog, channel=channel, **scope))
    return picked.select(*LATEST_COLUMNS)


def latest_by_version(catalog: DataFrame, channel: str | None = "stable", **scope) -> DataFrame:
    """Latest release by version number, and whether it differs from the time pick.

    Both picks come out of one aggregation, so this costs one shuffle.
    """
    scoped = in_scope(catalog, channel=channel, **scope)
    by_time = F.max(F.struct("release_num", "version", "ident")).alias("t")
    by_version = F.max(F.struct(version_key("version").alias("vk"), "release_num", "ident", "version")).alias("v")
    return scoped.groupBy(*PACKAGE_KEY).agg(by_time, by_version).select(
        *PACKAGE_KEY,
        F.col("v.ident").alias("ident"),
        F.col("v.version").alias("version"),
        F.col("v.release_num").alias("release_num"),
        (F.col("v.ident") != F.col("t.ident")).alias("differs"),
    )


def with_exclusion(latest: DataFrame) -> DataFrame:
    return latest.withColumn("reason", exclusion_reason("name", "package_type"))


def excluded_internal_packages(latest: DataFrame) -> DataFrame:
    """Latest releases that a sync never promotes, with the first matching reason.

    Exclusion runs on the latest pick: an older release never replaces an
    excluded latest one.
    """
    return (
        with_exclusion(latest)
        .where(F.col("reason").isNotNull())
        .select("registry", "origin", "name", "target", "ident", "reason")
    )


def promotable(latest: DataFrame) -> DataFrame:
    """Latest releases that the exclusion rules keep."""
    return with_exclusion(latest).where(F.col("reason").isNull()).drop("reason")
