"""Origin key listings as key revisions with their creation time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import release_time


def read_key_revisions(keys: DataFrame) -> DataFrame:
    """One row per distinct (registry, origin, kind, revision).

    The revision is the fifth ``/`` field of the listing location
    (``/origins/<origin>/keys/<revision>``) when there is one, else the
    stored revision.  Its creation time is the revision read as a UTC
    ``yyyyMMddHHmmss``, null when that is no valid time.
    """
    revision = F.when(F.col("location").isNotNull(), F.split_part("location", F.lit("/"), F.lit(5))).otherwise(
        F.col("revision")
    )
    return (
        keys.select("registry", "origin", "kind", revision.alias("revision"), "file_name")
        .groupBy("registry", "origin", "kind", "revision")
        .agg(F.min("file_name").alias("file_name"))
        .select("registry", "origin", "kind", "revision", release_time("revision").alias("created_at"), "file_name")
    )
