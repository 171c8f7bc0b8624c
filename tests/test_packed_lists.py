"""Dependency lists as text, and how much the dependency jobs move and store."""

import os

from pyspark.sql import functions as F

from depotlens import jobs
from depotlens.functions.idents import packed_idents, unpacked_idents
from depotlens.operators import catalog as cat
from depotlens.plans.summary import catalog_summary
from depotlens.plans.sync import preset_sync_plan, presets_from_mapping
from depotlens.sources.details import load_package_details
from depotlens.streaming.buckets import gathered
from depotlens.tables import local_path, repeats_apart, work_dir
from tests.rows import collect, detail, frame, registries

DEPS = ["o/b/1/20240101000000", "o/b/1/20240101000000", "o/c/1/20240101000000"]


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def small_catalog(spark):
    rows = [detail(1, "o/a/1/20240101000000", tdeps=DEPS, build_tdeps=DEPS[:1]), detail(2, "o/b/1/20240101000000")]
    catalog = cat.current_package_catalog(frame(spark, "pkg_details", rows))
    return spark.createDataFrame(catalog.collect(), catalog.schema)


def test_packed_lists_come_back_unchanged(spark):
    lists = [None, [], [None], [(None, "", 'a"b\\', "é\n,")], [("o", "n", "1", "2"), ("o", "n", "1", None)]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, d array<struct<origin:string,name:string,version:string,release:string>>")
    back = df.select("i", "d", unpacked_idents(packed_idents("d")).alias("back"))
    assert back.where(~F.col("d").eqNullSafe(F.col("back"))).count() == 0


def test_catalog_shuffles_lists_as_text(spark):
    plan = cat.current_package_catalog(frame(spark, "pkg_details", [detail(1, "o/a/1/20240101000000", tdeps=DEPS)]), ["tdeps"])
    assert "json" in plan._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [d["name"] for d in plan.first()["tdeps"]] == ["b", "b", "c"]


def releases_with_repeats(spark):
    """Three releases: one fetched once, one saved twice and one fetched again with other dependencies."""
    once, twice, again = (f"o/{n}/1/20240101000000" for n in ("once", "twice", "again"))
    return frame(spark, "pkg_details", [
        detail(1, once, tdeps=DEPS), detail(2, twice, tdeps=DEPS[:1]), detail(2, twice, tdeps=DEPS[:1]),
        detail(3, again, tdeps=DEPS[:1], fetched=5), detail(4, again, tdeps=DEPS, fetched=1), detail(5, None),
    ])


def test_repeated_rows_are_told_apart(spark):
    single, others = repeats_apart(releases_with_repeats(spark), ["detail_id"])
    assert (collect(single, "detail_id"), collect(others, "detail_id")) == ([(1,), (3,), (4,), (5,)], [(2,), (2,)])
    assert repeats_apart(releases_with_repeats(spark), ["detail_id"], max_repeated=0) is None


def test_only_releases_fetched_again_are_shuffled_with_their_lists(spark):
    got = cat.current_package_catalog(releases_with_repeats(spark), ["tdeps"])
    assert "LeftAnti" in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["name"], r["detail_id"], len(r["tdeps"])) for r in got.collect()) == [("again", 3, 1), ("once", 1, 3), ("twice", 2, 1)]


def test_only_copied_responses_are_shuffled(spark):
    got = load_package_details(releases_with_repeats(spark))
    assert "LeftAnti" in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["detail_id"], len(r["tdeps"])) for r in got.collect()) == [(1, 3), (2, 1), (3, 1), (4, 3)]


def test_a_preset_plan_picks_its_releases_once(spark):
    catalog = cat.current_package_catalog(frame(spark, "pkg_details", [detail(1, "o/a/1/20240101000000", tdeps=DEPS), detail(2, DEPS[0])]))
    presets = presets_from_mapping(spark, {"p": {"x86_64-linux": ["o/a", "o/none"]}})
    plan = preset_sync_plan(catalog, registries(spark), presets, "p")
    assert any("preset-picks" in file for file in plan.actions.inputFiles())
    assert collect(plan.actions, "action", "ident") == [("promote", "o/a/1/20240101000000"), ("upload", "o/a/1/20240101000000"), ("upload", DEPS[0])]
    assert collect(plan.unresolved, "entry") == [("o/none",)]


def test_buckets_are_gathered_with_packed_lists(spark):
    rows = small_catalog(spark).select("name", "tdeps", F.lit(1).alias("bucket"))
    got = gathered(rows)
    assert "json" in got._jdf.queryExecution().optimizedPlan().toString().lower()
    assert got.exceptAll(rows).isEmpty() and got.count() == 2


def new_tables(spark, label, before=()):
    """Tables of this label in the work folder, besides those that were there ``before``."""
    folder = local_path(work_dir(spark))
    return {f"{folder}/{name}" for name in os.listdir(folder) if name.startswith(label)} - set(before)


def test_summary_counts_edges_without_storing_lists(spark, tmp_path):
    partial = [*DEPS, "o//1/20240101000000"]
    frame(spark, "pkg_details", [
        detail(1, "o/a/1/20240101000000", tdeps=partial, build_tdeps=DEPS[:1]), detail(2, "o/b/1/20240101000000"),
        detail(3, "o/c/1/20240101000000", tdeps=DEPS, fetched=1), detail(4, "o/c/1/20240101000000", build_tdeps=DEPS[:2], fetched=2),
    ]).write.parquet(f"{tmp_path}/pkg_details.parquet")
    registries(spark).write.parquet(f"{tmp_path}/registries.parquet")
    before = new_tables(spark, "catalog")
    got = jobs.catalog_summary(spark, str(tmp_path))
    assert collect(got, "origin", "releases", "runtime_edges", "build_edges") == [("o", 3, 3, 3)]
    (stored,) = new_tables(spark, "catalog-", before)
    assert not {"tdeps", "build_tdeps"} & set(spark.read.parquet(stored).columns)
    whole = cat.current_package_catalog(spark.read.parquet(f"{tmp_path}/pkg_details.parquet"))
    assert catalog_summary(whole, registries(spark)).collect() == got.collect()
