"""Judging URLs by host and path rules with a sorted sweep, in DataFrame functions only.

A host written from its last label to its first, followed by the path, turns every
rule into a prefix, and so into an interval of sorted keys.  Such intervals nest or
lie apart.  One sorted pass over rules and URLs therefore needs only a stack: an
interval's start pushes its rule, its end pops it, and a URL takes the top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Reversed labels, a space (which sorts before any host character), then the path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(" "), path).cast("binary")


def matching_rules(urls: DataFrame, rules: DataFrame, buckets: int) -> DataFrame:
    """The longest fitting rule of each distinct (host, path) that any rule fits.

    ``rules`` has host, path and verdict.  URLs are dealt by hash into ``buckets``,
    each of which sweeps the whole sorted rule list, so no host can overload a task;
    the rule list is repeated once per bucket.  Each URL stands in the sweep once
    for every host its rule may name: its own and its parent domains, of which only those
    with no more labels than the longest rule host can fit.
    """
    longest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    labels = F.split(F.substring_index("host", ".", -longest), r"\.")
    rule_key = _key(F.split("host", r"\."), F.col("path"))
    # Of rules for the same place, a block wins over an allow.
    rules = (
        rules.where("host is not null and path is not null")
        .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(rule_key.alias("key"), F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict").alias("pushed"))
        .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    )
    nothing = F.lit(None).cast("string")
    starts = rules.select("bucket", "key", F.lit(1).alias("step"), "pushed", nothing.alias("host"), nothing.alias("path"))
    ends = rules.select(
        "bucket", F.concat("key", F.expr("X'FF'")).alias("key"), F.lit(-1).alias("step"), F.lit(None).cast(rules.schema["pushed"].dataType).alias("pushed"), nothing.alias("host"), nothing.alias("path")
    )
    places = urls.where("host <> ''").withColumn(
        "labels",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.slice(labels, i, F.size(labels)))),
    )
    visits = places.select(
        F.pmod(F.xxhash64("host", "path"), F.lit(buckets)).cast("int").alias("bucket"),
        _key(F.col("labels"), F.col("path")).alias("key"),
        F.lit(0).alias("step"),
        F.lit(None).cast(rules.schema["pushed"].dataType).alias("pushed"),
        "host",
        "path",
    )
    in_order = [F.col("key"), F.col("step").desc()]  # a rule covers a URL equal to its key
    swept = starts.unionByName(ends).unionByName(visits).withColumn(
        "depth", F.sum("step").over(Window.partitionBy("bucket").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0))
    )
    # The stack's top at depth d is the latest rule that was pushed at depth d.
    top = F.last("pushed", ignorenulls=True).over(
        Window.partitionBy("bucket", "depth").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        swept.withColumn("top", top)
        .where("step = 0 and depth > 0")
        .groupBy("host", "path")
        .agg(F.max("top").alias("top"))
        .select("host", "path", F.col("top.rule").alias("rule"), F.col("top.verdict").alias("verdict"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", buckets: int | None = None) -> DataFrame:
    """One row per page: page_id, host, path, the longest fitting rule and its verdict.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    URLs that no rule fits, nulls and texts without ``://`` included, have a null rule
    and the ``default`` verdict.  Repeated pages stay repeated; other columns are ignored.
    """
    buckets = buckets or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = matching_rules(placed.select("host", "path").distinct(), rules, buckets)
    return placed.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
