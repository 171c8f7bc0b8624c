"""How long releases wait in unstable before they reach a channel.

Successive detail responses show when a release was first seen and when it
first appeared in the channel.  Everything is an aggregation: per release
first, then per registry, origin and target, so a package with very many
releases is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["registry", "ident", "target"]


def release_promotion_delay(details: DataFrame, channel: str = "stable") -> DataFrame:
    """Per registry, origin and target: releases seen, releases that reached ``channel``,
    and the mean and longest wait in hours between a release's first fetch and
    its first fetch in ``channel``.

    ``details`` are typed detail rows; a release already in ``channel`` at its
    first fetch waited zero hours.
    """
    per_release = details.groupBy(*KEY, "origin").agg(
        F.min("fetched_at").alias("first_seen"),
        F.min(F.when(F.array_contains("channels", channel), F.col("fetched_at"))).alias("first_in_channel"),
    )
    wait = (F.unix_micros("first_in_channel") - F.unix_micros("first_seen")) / 3.6e9
    return per_release.groupBy("registry", "origin", "target").agg(
        F.count("*").alias("releases"),
        F.count("first_in_channel").alias("promoted"),
        F.avg(wait).alias("mean_delay_hours"),
        F.max(wait).alias("max_delay_hours"),
    )
