"""Storage footprint of every mirror, and what a full sync would add to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.reconcile import mirror_pairs

KEY = ["registry", "ident", "target"]


def mirror_footprint(catalog: DataFrame, registries: DataFrame, actions: DataFrame, channel: str = "stable") -> DataFrame:
    """Per mirror and target: releases and bytes held, in ``channel``, and added by a sync.

    ``actions`` is a sync plan (``plans.sync.mirror_sync_plan``); its
    uploads of releases the mirror does not hold yet are the new releases,
    sized from the upstream catalog.  Sizes that are null or negative count
    as unknown and add no bytes.  Held and new rows are tagged, unioned and
    reduced in one aggregation, so a hot target is combined map-side.
    """
    pairs = mirror_pairs(registries)
    held = catalog.join(pairs.select("registry"), "registry", "left_semi")
    held_rows = held.select(
        *KEY, "size_bytes",
        F.coalesce(F.array_contains("channels", channel), F.lit(False)).alias("in_channel"),
        F.lit(False).alias("is_new"),
    )
    upstream_sizes = catalog.select(F.col("registry").alias("upstream"), "ident", "target", "size_bytes")
    new_rows = (
        actions.where(F.col("action") == "upload").select(*KEY).distinct()
        .join(held.select(*KEY), KEY, "left_anti")
        .join(pairs, "registry")
        .join(upstream_sizes, ["upstream", "ident", "target"], "left")
        .select(*KEY, "size_bytes", F.lit(False).alias("in_channel"), F.lit(True).alias("is_new"))
    )
    known = F.col("size_bytes").isNotNull() & (F.col("size_bytes") >= 0)

    def total_bytes(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond & known, F.col("size_bytes"))), F.lit(0)).cast("long")

    return held_rows.unionByName(new_rows).groupBy("registry", "target").agg(
        F.count_if(~F.col("is_new")).alias("releases"),
        total_bytes(~F.col("is_new")).alias("held_bytes"),
        F.count_if("in_channel").alias(f"{channel}_releases"),
        total_bytes(F.col("in_channel")).alias(f"{channel}_bytes"),
        F.count_if("is_new").alias("new_releases"),
        total_bytes(F.col("is_new")).alias("new_bytes"),
        F.count_if(~known).alias("unknown_sizes"),
    )
