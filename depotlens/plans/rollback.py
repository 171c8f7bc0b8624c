"""Planning how to return mirrors' channels to an earlier state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.plans.sync import ACTION_COLUMNS
from depotlens.sources.details import typed_details


def channel_rollback_plan(
    raw_details: DataFrame, registries: DataFrame, channel: str = "stable", as_of: dt.datetime | None = None, days: int = 30
) -> DataFrame:
    """Actions after which each mirror's ``channel`` holds exactly what it held at ``as_of``.

    Releases that joined since are demoted (phase 1), those that left are promoted
    (phase 2); other channels stay as they are.  What a release's channels were at a time
    is what its latest response up to then says, whatever the arrival order.  ``as_of``
    defaults to ``days`` before the newest response.

    Both states come out of one aggregation that is combined before the shuffle, so the
    whole history is read once and never joined with itself.
    """
    if as_of is None:
        newest = F.max("fetched_at") - F.make_dt_interval(F.lit(days))
        as_of = raw_details.agg(newest).first()[0]
    mirrors = F.broadcast(registries.where("role = 'mirror'").select("registry").distinct())
    state = F.struct("fetched_at", "detail_id", F.array_contains("channels", channel).alias("member"))
    held = typed_details(raw_details).join(mirrors, "registry", "left_semi").groupBy("registry", "ident", "target").agg(
        F.max(state)["member"].alias("now"),
        F.coalesce(F.max(F.when(F.col("fetched_at") <= F.lit(as_of), state))["member"], F.lit(False)).alias("then"),
    )
    return held.where("now <> then").select(
        "registry", F.when(F.col("now"), 1).otherwise(2).alias("phase"), F.when(F.col("now"), "demote").otherwise("promote").alias("action"),
        "ident", "target", F.lit(channel).alias("channel"),
    ).select(*ACTION_COLUMNS)
