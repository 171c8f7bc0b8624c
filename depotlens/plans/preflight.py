"""What a mirror would refuse of a sync plan, before anything is transferred."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import NATIVE_TYPE, ident_text
from depotlens.operators.audits import MIB, public_key_holders
from depotlens.operators.reconcile import mirror_pairs


def sync_preflight(actions: DataFrame, catalog: DataFrame, registries: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per problem of each planned upload that its mirror lacks.

    ``actions`` is a sync plan.  Type and size are those of the upstream's
    release; an origin has a key if the mirror or its upstream lists a public
    one.  ``roots`` counts the plan's promoted releases that are the refused
    one or name it as a run-time dependency, so would stay incomplete.
    """
    key = ["registry", "ident", "target"]
    pairs = mirror_pairs(registries).join(
        registries.select("registry", "enabled_targets", "native_origins", "max_upload_mib"), "registry"
    )
    upstream = catalog.select(
        F.col("registry").alias("upstream"), "ident", "target", "origin", "package_type", "size_bytes", "tdeps"
    )
    planned = actions.where(F.col("action").isin("upload", "promote")).select(*key, "action").distinct()
    planned = planned.join(pairs, "registry").join(upstream, ["upstream", "ident", "target"])

    holders = public_key_holders(keys)
    keyed = holders.unionByName(
        holders.withColumnRenamed("registry", "upstream").join(mirror_pairs(registries), "upstream").select("registry", "origin")
    ).distinct().withColumn("keyed", F.lit(True))
    uploads = (
        planned.where(F.col("action") == "upload")
        .join(catalog.select(*key), key, "left_anti")
        .join(keyed, ["registry", "origin"], "left")
    )
    problems = F.array_compact(F.array(
        F.when(F.col("keyed").isNull(), F.lit("no_public_key")),
        F.when(~F.coalesce(F.array_contains("enabled_targets", F.col("target")), F.lit(False)), F.lit("target_not_enabled")),
        F.when(
            (F.col("package_type") == NATIVE_TYPE)
            & ~F.coalesce(F.array_contains("native_origins", F.col("origin")), F.lit(False)),
            F.lit("native_not_allowed"),
        ),
        F.when(F.col("size_bytes") > F.col("max_upload_mib").cast("long") * MIB, F.lit("too_large")),
    ))
    refused = uploads.select(*key, F.explode(problems).alias("problem"))

    named = F.transform("tdeps", lambda d: ident_text(d["origin"], d["name"], d["version"], d["release"]))
    needed = (
        planned.where(F.col("action") == "promote")
        .select("registry", "target", F.explode(F.array_union(F.array("ident"), F.coalesce(named, F.array().cast("array<string>")))).alias("ident"))
        .groupBy(*key)
        .agg(F.count("*").alias("roots"))
    )
    return refused.join(needed, key, "left").select(*key, "problem", F.coalesce("roots", F.lit(0)).cast("long").alias("roots"))
