"""The current catalog snapshot and its channel memberships and history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.idents import IDENT_PARTS, ident_text, packed_idents, unpacked_idents, usable_idents
from depotlens.operators.ordered import PIECES, SPLIT_ABOVE, cut_points, with_pieces
from depotlens.sources.details import typed_details
from depotlens.tables import repeats_apart

CATALOG_KEY = ["registry", "ident", "target"]
CATALOG_COLUMNS = [
    "registry", "ident", "target", "origin", "name", "version", "release", "release_num",
    "package_type", "visibility", "channels", "tdeps", "build_tdeps", "size_bytes", "fetched_at",
    "detail_id",
]
# Carried only if asked for: the usable entries of each list, for jobs that need no more of them.
EDGE_COUNTS = {"runtime_edges": "tdeps", "build_edges": "build_tdeps"}


def edge_counts(rows: DataFrame) -> DataFrame:
    """``rows`` with how many usable entries their run-time and build-time lists have."""
    return rows.withColumns({count: F.coalesce(F.size(usable_idents(c)), F.lit(0)) for count, c in EDGE_COUNTS.items()})


def current_package_catalog(raw_details: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The most recently fetched state of every (registry, ident, target).

    Written as an aggregation, not a window: ``max(struct(fetched_at,
    detail_id, ...))`` is combined map-side, so a release fetched many times
    (or saved many times over) never lands whole in one task, and repeated
    responses need no separate de-duplication pass.  Arrival order is
    irrelevant; only ``fetched_at`` and then ``detail_id`` decide.
    """
    return latest_state(typed_details(raw_details), columns)


def latest_state(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest fetched row per catalog key among typed rows (catalog or detail shaped).

    The ident parts are the grouping keys, from which the ident follows, so
    filters on origin or name reach the scan.  Dependency lists, by far the
    largest part, stay where they are unless a key repeats; then they travel
    as packed text.  So do the ``EDGE_COUNTS`` taken from them, as numbers.
    ``columns`` limits the carried columns (keys, ``fetched_at`` and
    ``detail_id`` always come along): the winning row travels through the
    shuffle as one struct, which column pruning cannot see into, so a job
    asks for what it reads and the scan reads only that.
    """
    keys = [*CATALOG_KEY, "origin", "name", "version", "release"]
    wanted = CATALOG_COLUMNS if columns is None else [c for c in CATALOG_COLUMNS if c in set(columns) | set(keys) | {"fetched_at", "detail_id"}]
    if counts := [c for c in EDGE_COUNTS if c in (columns or ())]:
        rows, wanted = edge_counts(rows), [*wanted, *counts]
    payload = [c for c in wanted if c not in keys and c not in ("fetched_at", "detail_id")]
    lists = [c for c in payload if c in ("tdeps", "build_tdeps")]
    single = None
    if (lists or counts) and (parts := repeats_apart(rows, ["registry", "target", *IDENT_PARTS])):
        single, rows = parts
    packed = rows.withColumns({c: packed_idents(c) for c in lists})
    picked = packed.groupBy("registry", "target", *IDENT_PARTS).agg(F.max(F.struct("fetched_at", "detail_id", *payload)).alias("row"))
    found = {c: F.col(c) for c in keys} | {"ident": ident_text()} | {c: unpacked_idents(f"row.{c}") for c in lists}
    latest = picked.select(*[found.get(c, F.col(f"row.{c}")).alias(c) for c in wanted])
    return latest if single is None else single.select(*wanted).unionByName(latest)


def channel_memberships(catalog: DataFrame) -> DataFrame:
    """One row per (registry, ident, target, channel) of the catalog.

    Channel lists are already distinct and the catalog key is unique, so the
    explode needs no de-duplication shuffle.
    """
    return catalog.select(*CATALOG_KEY, F.explode("channels").alias("channel"))


def write_snapshot(catalog: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a catalog snapshot as a new Parquet folder partitioned by registry.

    The rebalance hint gathers a registry's rows and lets Spark split large ones.
    """
    catalog.hint("rebalance", "registry").write.mode(mode).partitionBy("registry").parquet(path)


def channel_change_history(details: DataFrame, split_above: int = SPLIT_ABOVE, pieces: int = PIECES) -> DataFrame:
    """Channel changes between successive fetches of each release.

    ``details`` are distinct typed detail rows, ordered per (registry,
    ident, target) by ``fetched_at`` then ``detail_id``.  A release polled
    very often is cut into ordered pieces of fetch time
    (``operators.ordered``): the first fetch of a piece takes its previous
    channels from the last fetch of the piece before, so no release lands
    whole in one task.
    """
    rows = details.select(*CATALOG_KEY, "detail_id", "fetched_at", "channels")
    cuts = cut_points(rows, CATALOG_KEY, "fetched_at", split_above, pieces)
    cut = with_pieces(rows, CATALOG_KEY, "fetched_at", cuts)
    w = Window.partitionBy(*CATALOG_KEY, "piece").orderBy("fetched_at", "detail_id")
    prev = F.lag("channels").over(w)
    if cuts is not None:
        last = cut.groupBy(*CATALOG_KEY, "piece").agg(F.max(F.struct("fetched_at", "detail_id", "channels")).alias("last"))
        before = last.select(
            *CATALOG_KEY, "piece",
            F.lag("last.channels").over(Window.partitionBy(*CATALOG_KEY).orderBy("piece")).alias("piece_prev"),
        )
        cut = cut.join(before, [*CATALOG_KEY, "piece"])
        prev = F.when(F.row_number().over(w) == 1, F.col("piece_prev")).otherwise(prev)
    empty = F.array().cast("array<string>")
    return (
        cut.withColumn("prev", prev)
        .where(F.col("prev").isNull() | (F.col("prev") != F.col("channels")))
        .select(
            *CATALOG_KEY, "detail_id", "fetched_at",
            F.array_sort(F.array_except("channels", F.coalesce("prev", empty))).alias("added"),
            F.array_sort(F.array_except(F.coalesce("prev", empty), "channels")).alias("removed"),
        )
    )
