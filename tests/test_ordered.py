"""Ordered steps split into pieces for hot keys: gaps, medians, channel history and listing gaps."""

import statistics

import pytest
from pyspark.sql import functions as F

from depotlens import jobs, testing
from depotlens.operators import cadence, ordered
from depotlens.operators import catalog as cat
from depotlens.reference import reference_sql
from depotlens.sources import details as det
from depotlens.sources import listings
from depotlens.schema import TABLES
from depotlens.tables import read_table


def brute_gaps(rows):
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, set()).add(v)
    out = []
    for k, vs in by_key.items():
        ordered = sorted(vs)
        out += [(k, b - a) for a, b in zip(ordered, ordered[1:])]
    return sorted(out)


# Made-up values: one hot key with many repeats and ties, small keys, and a key with a single value.
ROWS = (
    [("hot", v) for v in [5, 5, 1, 9, 3, 3, 3, 40, 41, 41, 2, 17, 17, 100, 0, 8]]
    + [("small", v) for v in [7, 1]]
    + [("one", 4)]
)


@pytest.mark.parametrize("split_above", [0, 3, 1000])
@pytest.mark.parametrize("pieces", [2, 5])
def test_gaps_match_brute_force(spark, split_above, pieces):
    times = spark.createDataFrame(sorted(set(ROWS)), "k string, v long")
    got = ordered.consecutive_gaps(times, ["k"], "v", split_above=split_above, pieces=pieces)
    assert sorted(tuple(r) for r in got.collect()) == brute_gaps(ROWS)


@pytest.mark.parametrize("split_above", [0, 3, 1000])
@pytest.mark.parametrize("pieces", [2, 5])
def test_median_matches_brute_force(spark, split_above, pieces):
    values = spark.createDataFrame(ROWS, "k string, v long").withColumn("v", F.col("v").cast("double"))
    got = dict(ordered.exact_median(values, ["k"], "v", split_above=split_above, pieces=pieces).collect())
    expected = {}
    for k, v in ROWS:
        expected.setdefault(k, []).append(v)
    assert got == {k: float(statistics.median(vs)) for k, vs in expected.items()}


def test_pieces_are_ordered_ranges(spark):
    df = spark.createDataFrame(ROWS, "k string, v long")
    cut = ordered.ordered_pieces(df, ["k"], "v", split_above=3, pieces=4)
    spans = cut.where("k = 'hot'").groupBy("piece").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("piece").collect()
    assert len(spans) > 1
    assert all(a["hi"] < b["lo"] for a, b in zip(spans, spans[1:]))
    assert cut.where("k <> 'hot'").where("piece <> 0").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_cadence_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    catalog = jobs._catalog(spark, root, jobs.PICK)
    actual = testing.spark_rows(cadence.release_cadence(catalog, split_above=2, pieces=3))
    expected = testing.duckdb_rows(root, reference_sql()["release_cadence"])
    assert actual == expected, testing.diff(expected, actual)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_channel_history_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    details = det.load_package_details(read_table(spark, root, "pkg_details"))
    actual = testing.spark_rows(cat.channel_change_history(details, split_above=1, pieces=3))
    expected = testing.duckdb_rows(root, reference_sql()["channel_change_history"])
    assert actual == expected, testing.diff(expected, actual)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_listing_status_matches_unsplit(spark, data_dir, folder):
    pages = read_table(spark, f"{data_dir}/{folder}", "listing_pages")
    whole = testing.spark_rows(listings.listing_status(pages))
    split = testing.spark_rows(listings.listing_status(pages, split_above=1, pieces=3))
    assert split == whole, testing.diff(whole, split)


def test_split_listing_finds_gaps_across_pieces(spark):
    # Made-up pages of two listings: listing 1 covers 0..9, listing 2 misses 4..5.
    rows = [
        (1, 11, 0, 3, 4), (1, 12, 4, 6, 3), (1, 13, 7, 9, 3),
        (2, 21, 0, 3, 4), (2, 22, 6, 9, 4), (2, 23, 2, 3, 2),
    ]
    entry = {"origin": "core", "name": "x", "version": "1", "release": "20260101000000"}
    data = [
        {"page_id": p, "fetch_id": f, "registry": "public", "origin": "core", "channel": "stable",
         "range_start": s, "range_end": e, "total_count": 10, "fetched_at": None, "data": [entry] * n}
        for f, p, s, e, n in rows
    ]
    pages = spark.createDataFrame(data, TABLES["listing_pages"])
    for split_above in (0, 100):
        got = {r["fetch_id"]: r["has_gap"] for r in listings.listing_status(pages, split_above=split_above, pieces=3).collect()}
        assert got == {1: False, 2: True}
