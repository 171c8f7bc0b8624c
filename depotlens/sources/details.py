"""Saved package-detail responses: typed release rows and quarantined bodies.

A detail response is usable when it parsed (no corrupt body) and names a full
ident and a target.  Usable rows become release rows with a canonical target,
a joined ident, a numeric release, and channel and dependency lists where a
missing list reads as empty.  Every other response goes to the reject table
with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotlens.functions.idents import IDENT_PARTS, blank, ident_text, normalize_target, packed_idents, release_num, unpacked_idents
from depotlens.schema import IDENT_LIST, STRINGS, TABLES
from depotlens.sources.files import path_part, read_responses
from depotlens.tables import repeats_apart

RESPONSE_FIELDS = ["target", "package_type", "visibility", "channels", "tdeps", "build_tdeps", "size_bytes"]

DETAIL_COLUMNS = [
    "detail_id", "registry", "fetched_at", "origin", "name", "version", "release", "ident",
    "release_num", "target", "package_type", "visibility", "channels", "tdeps", "build_tdeps",
    "size_bytes",
]


def reject_reason() -> F.Column:
    """First reason a raw detail row cannot become a release row, else null."""
    any_blank = F.lit(False)
    all_blank = F.lit(True)
    for part in IDENT_PARTS:
        any_blank = any_blank | blank(part)
        all_blank = all_blank & blank(part)
    return (
        F.when(F.col("corrupt_record").isNotNull(), F.lit("unparseable"))
        .when(all_blank, F.lit("no_ident"))
        .when(any_blank, F.lit("partial_ident"))
        .when(blank("target"), F.lit("no_target"))
    )


def typed_details(raw: DataFrame) -> DataFrame:
    """Usable raw rows as typed release rows; repeated responses are kept."""
    return raw.where(reject_reason().isNull()).select(
        "detail_id", "registry", "fetched_at", "origin", "name", "version", "release",
        ident_text().alias("ident"),
        release_num("release").alias("release_num"),
        normalize_target("target").alias("target"),
        "package_type", "visibility",
        F.array_sort(F.array_distinct(F.coalesce("channels", F.array().cast(STRINGS)))).alias("channels"),
        F.coalesce("tdeps", F.array().cast(IDENT_LIST)).alias("tdeps"),
        F.coalesce("build_tdeps", F.array().cast(IDENT_LIST)).alias("build_tdeps"),
        "size_bytes",
    )


def load_package_details(raw: DataFrame) -> DataFrame:
    """One typed row per distinct usable ``detail_id``.

    Rows sharing a ``detail_id`` are copies of one response, so any one of
    them stands for all.  Only rows that may have copies are shuffled, with
    packed dependency lists.
    """
    lists, rows, single = ["tdeps", "build_tdeps"], typed_details(raw), None
    if parts := repeats_apart(rows, ["detail_id"]):
        single, rows = parts
    rows = rows.withColumns({c: packed_idents(c) for c in lists}).dropDuplicates(["detail_id"])
    rows = rows.withColumns({c: unpacked_idents(c) for c in lists})
    return rows if single is None else single.unionByName(rows)


def detail_rejects(raw: DataFrame) -> DataFrame:
    """One row per distinct unusable ``detail_id`` with its reason."""
    return (
        raw.select("detail_id", "registry", "fetched_at", reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["detail_id"])
    )


#: A detail response names its release in a nested ``ident``; the other fields are those of the raw table.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("ident", IDENT_LIST.elementType),
    *[f for f in TABLES["pkg_details"] if f.name in RESPONSE_FIELDS],
])


def read_detail_json(spark: SparkSession, path: str, registry: str | None = None) -> DataFrame:
    """Saved detail responses, one JSON body per file, as ``pkg_details`` rows.

    Files live in ``registry=<r>/fetched_at=<epoch seconds>/`` folders; without
    the second, the file's own time counts.  Bodies that do not parse keep their
    text in ``corrupt_record`` and null fields, so they flow into
    :func:`detail_rejects` like any other reject.  With ``registry`` only its folder
    is listed.
    """
    fetched = F.timestamp_seconds(path_part("fetched_at").try_cast("long"))
    return read_responses(spark, path, RESPONSE_SCHEMA, registry=registry).select(
        F.xxhash64("full").alias("detail_id"), path_part("registry").alias("registry"),
        F.coalesce(fetched, "saved_at").alias("fetched_at"),
        *[F.col(f"body.ident.{part}").alias(part) for part in IDENT_PARTS],
        *[F.col(f"body.{name}").alias(name) for name in RESPONSE_FIELDS],
        "corrupt_record",
    )


def save_package_details(raw: DataFrame, out: str, rejects_out: str, mode: str = "errorifexists") -> None:
    """Write the release rows and the reject table as Parquet tables."""
    load_package_details(raw).write.mode(mode).parquet(out)
    detail_rejects(raw).write.mode(mode).parquet(rejects_out)
