"""Ordered work per key without putting a hot key into one task.

Consecutive differences, running maxima, lags and exact medians need the
rows of one key in order.  A plain window partitioned by the key would put
every row of a hot key (say, a third of the table) into one task.  Instead,
keys with more than ``split_above`` rows are cut into ordered pieces at
approximate quantiles of the ordering value; windows then run per (key,
piece), and a small table with one row per piece stitches the pieces back
together.  The quantiles only choose where to cut, so results stay exact
however good the approximation is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.tables import broadcast_if_small

# Rows of one key above which its ordered work is split into pieces.
SPLIT_ABOVE = 1_000_000
# Number of pieces a split key is cut into.
PIECES = 256


def cut_points(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    split_above: int = SPLIT_ABOVE,
    pieces: int = PIECES,
) -> DataFrame | None:
    """(keys, _cuts) for keys with more than ``split_above`` rows; None when there are none.

    Only hot keys get cut points, so the table holds at most
    ``rows / split_above`` rows; it is broadcast behind a size check.
    """
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    hot = sizes.where(F.col("_n") > split_above).select(*keys)
    if hot.isEmpty():
        return None
    fractions = [i / pieces for i in range(1, pieces)]
    return broadcast_if_small(
        df.join(broadcast_if_small(hot), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.percentile_approx(value, fractions, 10_000).alias("_cuts"))
    )


def with_pieces(df: DataFrame, keys: Sequence[str], value: str, cuts: DataFrame | None) -> DataFrame:
    """``df`` with a ``piece`` column taken from ``cuts`` (piece 0 for keys without cuts)."""
    if cuts is None:
        return df.withColumn("piece", F.lit(0))
    piece = F.coalesce(F.size(F.filter("_cuts", lambda c: c <= F.col(value))), F.lit(0))
    return df.join(cuts, list(keys), "left").withColumn("piece", piece).drop("_cuts")


def ordered_pieces(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    split_above: int = SPLIT_ABOVE,
    pieces: int = PIECES,
) -> DataFrame:
    """``df`` with a ``piece`` column: ordered ranges of ``value`` within each key.

    Every row of a piece is ordered before every row of the next piece of
    the same key, equal values included.  Keys with at most ``split_above``
    rows stay whole (piece 0).
    """
    return with_pieces(df, keys, value, cut_points(df, keys, value, split_above, pieces))


def consecutive_gaps(times: DataFrame, keys: Sequence[str], value: str, **split) -> DataFrame:
    """Differences between consecutive distinct values of ``value`` per key.

    ``times`` holds distinct (keys, value) rows of a numeric ``value``.
    Returns (keys, gap), one row per consecutive pair.
    """
    keys = list(keys)
    cut = ordered_pieces(times, keys, value, **split)
    inner = cut.select(
        *keys, (F.col(value) - F.lag(value).over(Window.partitionBy(*keys, "piece").orderBy(value))).alias("gap")
    ).where(F.col("gap").isNotNull())
    bounds = cut.groupBy(*keys, "piece").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    across = bounds.select(
        *keys, (F.col("lo") - F.lag("hi").over(Window.partitionBy(*keys).orderBy("piece"))).alias("gap")
    ).where(F.col("gap").isNotNull())
    return inner.unionByName(across)


def exact_median(values: DataFrame, keys: Sequence[str], value: str, **split) -> DataFrame:
    """Exact median of ``value`` per key: the middle value, or the mean of the middle two.

    Equal values are counted first and stay one row.  The rows are cut into
    ordered pieces; piece counts give each piece's first rank, and only the
    pieces holding a middle rank are ranked.
    """
    keys = list(keys)
    cut = ordered_pieces(values.groupBy(*keys, value).agg(F.count("*").alias("times")), keys, value, **split)
    counts = cut.groupBy(*keys, "piece").agg(F.sum("times").alias("cnt"))
    by_piece = Window.partitionBy(*keys).orderBy("piece")
    whole = Window.partitionBy(*keys)
    placed = counts.select(
        *keys, "piece",
        F.sum("cnt").over(by_piece).alias("upto"), F.col("cnt"),
        F.sum("cnt").over(whole).alias("n"),
    )
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1

    def inside(rank, count):
        return (F.col("upto") - F.col(count) < rank) & (rank <= F.col("upto"))

    middle = placed.where(inside(low, "cnt") | inside(high, "cnt")).select(
        *keys, "piece", (F.col("upto") - F.col("cnt")).alias("before"), low.alias("low"), high.alias("high")
    )
    ranked = cut.join(middle, [*keys, "piece"]).withColumn(
        "upto", F.col("before") + F.sum("times").over(Window.partitionBy(*keys, "piece").orderBy(value))
    )
    at_low, at_high = inside(F.col("low"), "times"), inside(F.col("high"), "times")
    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(at_low, F.col(value))) + F.max(F.when(at_high, F.col(value)))) / 2).alias("median")
    )
