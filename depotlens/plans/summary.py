"""Catalog summary: counts per registry, origin and target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.catalog import EDGE_COUNTS, edge_counts
from depotlens.operators.latest import latest_releases
from depotlens.operators.reconcile import mirror_missing_roots

KEY = ["registry", "origin", "target"]


def catalog_summary(catalog: DataFrame, registries: DataFrame) -> DataFrame:
    """Releases, packages, latest stable, missing from the mirror and edges of each kind.

    Each count is an aggregation to (registry, origin, target), so the
    joins that assemble the row meet small, already-reduced tables.
    ``catalog`` has the dependency lists or, which is much smaller, their ``EDGE_COUNTS``.
    """
    if not set(EDGE_COUNTS) <= set(catalog.columns):
        catalog = edge_counts(catalog)
    base = catalog.groupBy(*KEY).agg(
        F.count("*").alias("releases"), F.count_distinct("name").alias("packages"), *[F.sum(c).alias(c) for c in EDGE_COUNTS]
    )
    latest = latest_releases(catalog, channel="stable")
    latest_counts = latest.groupBy(*KEY).agg(F.count("*").alias("latest_stable"))
    missing = (
        mirror_missing_roots(catalog, registries, origins=None, targets=None, carry_latest=latest)
        .groupBy(*KEY)
        .agg(F.count("*").alias("missing"))
    )
    out = base
    for part in (latest_counts, missing):
        out = out.join(part, KEY, "left")
    return out.select(
        *KEY, "releases", "packages",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("latest_stable", "missing")], *EDGE_COUNTS,
    )
