"""Saved paged listings: complete listings as rows, incomplete ones reported.

A listing is one ``fetch_id``: all pages of one request.  It is complete when
its entries number exactly the largest ``total_count`` its pages report and
the page ranges cover ``0 .. total_count - 1`` without a gap.  A short
listing would make a mirror look like it lost packages, so incomplete
listings are never loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.idents import ident_text
from depotlens.operators.ordered import PIECES, SPLIT_ABOVE, cut_points, with_pieces


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages saved twice share a ``page_id`` and are copies; keep one."""
    return pages.dropDuplicates(["page_id"])


def listing_status(pages: DataFrame, split_above: int = SPLIT_ABOVE, pieces: int = PIECES) -> DataFrame:
    """Per ``fetch_id``: pages, rows seen, reported total and completeness.

    Gaps are found with a running maximum of ``range_end`` over the pages of
    one listing, ordered by ``range_start``.  A listing with very many pages
    is cut into ordered pieces of ``range_start`` (``operators.ordered``):
    the running maximum then also takes the largest end of all earlier
    pieces, so no listing lands whole in one task.
    """
    rows = distinct_pages(pages).select(
        "fetch_id", "registry", "origin", "channel", "range_start", "range_end", "total_count", "page_id",
        F.size("data").alias("n"),
    )
    cuts = cut_points(rows, ["fetch_id"], "range_start", split_above, pieces)
    cut = with_pieces(rows, ["fetch_id"], "range_start", cuts)
    w = Window.partitionBy("fetch_id", "piece").orderBy("range_start", "range_end", "page_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered_to = F.max("range_end").over(w)
    if cuts is not None:
        ends = cut.groupBy("fetch_id", "piece").agg(F.max("range_end").alias("piece_end"))
        earlier = Window.partitionBy("fetch_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
        before = ends.select("fetch_id", "piece", F.max("piece_end").over(earlier).alias("earlier_end"))
        cut = cut.join(before, ["fetch_id", "piece"])
        covered_to = F.greatest(covered_to, F.col("earlier_end"))
    with_prev = cut.withColumn("covered_to", covered_to)
    gap = F.when(F.col("covered_to").isNull(), F.col("range_start") > 0).otherwise(
        F.col("range_start") > F.col("covered_to") + 1
    )
    per_fetch = with_prev.groupBy("fetch_id").agg(
        F.first("registry").alias("registry"),
        F.first("origin").alias("origin"),
        F.first("channel", ignorenulls=True).alias("channel"),
        F.count("*").alias("pages"),
        F.sum("n").alias("rows_seen"),
        F.max("total_count").alias("total_count"),
        F.bool_or(gap).alias("has_gap"),
        F.max("range_end").alias("max_end"),
    )
    complete = (F.col("rows_seen") == F.col("total_count")) & (
        (F.col("total_count") == 0) | (~F.col("has_gap") & (F.col("max_end") >= F.col("total_count") - 1))
    )
    # Pages without any total, such as error bodies, prove nothing.
    return per_fetch.withColumn("complete", F.coalesce(complete, F.lit(False)))


def load_channel_listings(pages: DataFrame) -> DataFrame:
    """One row per entry of every page of every complete listing, duplicates kept."""
    complete = listing_status(pages).where("complete").select("fetch_id")
    entries = (
        distinct_pages(pages)
        .join(complete, "fetch_id", "left_semi")
        .select("fetch_id", "range_start", "registry", "origin", "channel", F.posexplode("data").alias("i", "e"))
    )
    return entries.select(
        "fetch_id",
        (F.col("range_start") + F.col("i")).alias("position"),
        "registry", "origin", "channel",
        F.col("e.origin").alias("ident_origin"),
        F.col("e.name").alias("name"),
        F.col("e.version").alias("version"),
        F.col("e.release").alias("release"),
        ident_text("e.origin", "e.name", "e.version", "e.release").alias("ident"),
    )


def incomplete_listings(pages: DataFrame) -> DataFrame:
    """Listings whose pages do not add up to the reported total."""
    return listing_status(pages).where(~F.col("complete")).select(
        "fetch_id", "registry", "origin", "channel", "pages", "rows_seen", "total_count"
    )


def load_origin_listings(pages: DataFrame, origins: Sequence[str] | None = None) -> DataFrame:
    """Distinct package names of origin listings (any channel), complete or not."""
    scoped = pages.where(F.col("channel").isNull())
    if origins is not None:
        scoped = scoped.where(F.col("origin").isin(list(origins)))
    return (
        scoped.select("registry", F.explode("data").alias("e"))
        .select("registry", F.col("e.origin").alias("origin"), F.col("e.name").alias("name"))
        .distinct()
    )
