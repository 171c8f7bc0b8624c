"""Release cadence of every package in the upstream catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import release_time
from depotlens.operators.latest import in_scope
from depotlens.operators.ordered import PIECES, SPLIT_ABOVE, consecutive_gaps, exact_median
from depotlens.tables import work_dir

PKG = ["origin", "name", "target"]


def release_cadence(
    catalog: DataFrame, registry: str = "public", split_above: int = SPLIT_ABOVE, pieces: int = PIECES
) -> DataFrame:
    """Releases, first and last release time and median gap (hours) per package and target.

    Gaps are taken between consecutive *distinct* release times, which are
    first reduced by aggregation; the median is exact.  Both ordered steps
    split hot packages into ordered pieces (``operators.ordered``), so no package
    lands whole in one task.
    """
    rows = in_scope(catalog, registries=[registry]).where(F.col("release_num").isNotNull())
    rows = rows.select(*PKG, "ident", release_time("release").alias("t"))
    counts = rows.groupBy(*PKG).agg(
        F.count_distinct("ident").alias("releases"),
        F.min("t").alias("first_release"),
        F.max("t").alias("last_release"),
    )
    split = {"split_above": split_above, "pieces": pieces}
    # Each ordered step reads its input three times (row counts, cut points,
    # the step itself), so both narrow inputs are written once rather than
    # recomputed from the catalog.
    work_dir(catalog.sparkSession)
    times = rows.where(F.col("t").isNotNull()).select(*PKG, F.unix_micros("t").alias("us")).distinct().checkpoint()
    gaps = consecutive_gaps(times, PKG, "us", **split).withColumn("gap", F.col("gap") / 3.6e9).checkpoint()
    medians = exact_median(gaps, PKG, "gap", **split).withColumnRenamed("median", "median_gap_hours")
    return counts.join(medians, PKG, "left").select(
        *PKG, "releases", "first_release", "last_release", "median_gap_hours"
    )
