"""Hand-worked cases of the catalog rules, on small rows built here."""

from pyspark.sql import functions as F

from depotlens.operators import catalog as cat
from depotlens.operators import latest as lat
from depotlens.operators import reconcile as rec
from depotlens.operators.changes import apply_actions
from depotlens.plans import sync
from depotlens.sources import details as det
from tests.rows import collect, detail, frame, registries


def catalog_of(spark, rows):
    return cat.current_package_catalog(frame(spark, "pkg_details", rows))


def test_rejects_take_the_first_reason(spark):
    # The unparseable body below is made up for the test.
    raw = frame(spark, "pkg_details", [
        detail(1, None, corrupt="<html>"),
        detail(2, None),
        detail(3, "o/a/1/20240101000000", target=None),
        detail(4, "o/a/1/20240101000000"),
        detail(4, "o/a/1/20240101000000"),
    ] + [dict(detail(5, "o/a/1/20240101000000"), version="")])
    assert collect(det.detail_rejects(raw), "detail_id", "reason") == [
        (1, "unparseable"), (2, "no_ident"), (3, "no_target"), (5, "partial_ident")
    ]
    loaded = det.load_package_details(raw)
    assert collect(loaded, "detail_id") == [(4,)]


def test_load_normalises_targets_channels_and_release(spark):
    raw = frame(spark, "pkg_details", [
        detail(1, "o/a/1/20240101000000", target="x86_64-linux-2", channels=["stable", "Stable", "stable", " stable"]),
        detail(2, "o/b/1/2024010100000", target="x86_64-linux_kernel2", channels=None),
    ])
    rows = {r["detail_id"]: r for r in det.load_package_details(raw).collect()}
    assert rows[1]["target"] == rows[2]["target"] == "x86_64-linux-kernel2"
    assert rows[1]["channels"] == [" stable", "Stable", "stable"]
    assert rows[2]["channels"] == [] and rows[2]["release_num"] is None
    assert rows[1]["release_num"] == 20240101000000


def test_latest_fetch_wins_whatever_the_arrival_order(spark):
    rows = [
        detail(9, "o/a/1/20240101000000", channels=["unstable"], fetched=1),
        detail(3, "o/a/1/20240101000000", channels=["unstable", "stable"], fetched=5),
        detail(7, "o/a/1/20240101000000", channels=["stable"], fetched=5),
    ]
    got = catalog_of(spark, rows).collect()
    assert len(got) == 1 and got[0]["detail_id"] == 7 and got[0]["channels"] == ["stable"]


def test_latest_by_release_and_by_version(spark):
    catalog = catalog_of(spark, [
        detail(1, "o/a/1.10.0/20240101000100"),
        detail(2, "o/a/1.9.0/20240101000200"),
    ])
    assert collect(lat.latest_releases(catalog), "ident") == [("o/a/1.9.0/20240101000200",)]
    by_version = lat.latest_by_version(catalog).collect()[0]
    assert by_version["ident"] == "o/a/1.10.0/20240101000100" and by_version["differs"]


def test_version_key_orders_digit_runs_as_numbers(spark):
    versions = ["", "rc", "1", "1.2", "1.10", "1.9.9", "01.10", "2", "10", "100000000000000000000000001"]
    df = spark.createDataFrame([(v,) for v in versions], "version string")
    from depotlens.functions.idents import version_key
    ordered = [r["version"] for r in df.orderBy(version_key("version"), "version").collect()]
    assert ordered == ["", "rc", "1", "1.2", "1.9.9", "01.10", "1.10", "2", "10", "100000000000000000000000001"]


def test_exclusion_runs_after_latest(spark):
    catalog = catalog_of(spark, [
        detail(1, "core/x/1/20240101000000"),
        detail(2, "core/x/2/20240102000000", package_type="Native"),
        detail(3, "core/x-stage1-libs/1/20240101000000", package_type=None),
        detail(4, "core/build-tools-x/1/20240101000000", package_type=None),
        detail(5, "core/my-build-tools-x/1/20240101000000", package_type=None),
        detail(6, "core/x-stage2/1/20240101000000", package_type=None),
        detail(7, "core/native-x/1/20240101000000", package_type=None),
    ])
    excluded = lat.excluded_internal_packages(lat.latest_releases(catalog))
    assert collect(excluded, "name", "reason") == [
        ("build-tools-x", "build_tools"), ("x", "native"), ("x-stage1-libs", "stage")
    ]


def test_missing_roots_count_unstable_only_as_missing(spark):
    catalog = catalog_of(spark, [
        detail(1, "core/a/1/20240101000000"),
        detail(2, "core/a/1/20240101000000", registry="mirror", channels=["unstable"]),
        detail(3, "core/b/1/20240101000000"),
        detail(4, "core/b/1/20240101000000", registry="mirror", target="x86_64-windows"),
    ])
    missing = rec.mirror_missing_roots(catalog, registries(spark))
    assert collect(missing, "registry", "ident") == [("mirror", "core/a/1/20240101000000")]


def test_foreign_packages_ignore_older_upstream_releases(spark):
    catalog = catalog_of(spark, [
        detail(1, "core/a/1/20240101000000"),
        detail(2, "core/a/2/20240201000000"),
        detail(3, "core/a/1/20240101000000", registry="mirror"),
        detail(4, "core/z/1/20240101000000", registry="mirror"),
    ])
    foreign = rec.foreign_packages(catalog, registries(spark))
    assert collect(foreign, "registry", "ident") == [("mirror", "core/z/1/20240101000000")]


def test_sync_fails_or_demotes_foreign_and_uploads_dependencies(spark):
    catalog = catalog_of(spark, [
        detail(1, "core/a/1/20240101000000", tdeps=["core/lib/1/20230101000000", "core/gone/1/20230101000000"]),
        detail(2, "core/lib/1/20230101000000", package_type="Native"),
        detail(3, "core/z/1/20240101000000", registry="mirror"),
    ])
    regs = registries(spark)
    failing = sync.mirror_sync_plan(catalog, regs, on_foreign="fail")
    assert failing.actions.count() == 0
    assert collect(failing.failures, "registry") == [("mirror",)]
    plan = sync.mirror_sync_plan(catalog, regs, on_foreign="demote")
    assert collect(plan.actions, "phase", "action", "ident") == [
        (1, "demote", "core/z/1/20240101000000"),
        (2, "upload", "core/a/1/20240101000000"),
        (2, "upload", "core/lib/1/20230101000000"),
        (3, "promote", "core/a/1/20240101000000"),
    ]
    assert collect(plan.unknown_dependencies, "ident") == [("core/gone/1/20230101000000",)]


def test_second_sync_after_apply_is_empty(spark):
    catalog = catalog_of(spark, [
        detail(1, "core/a/1/20240101000000", tdeps=["core/lib/1/20230101000000"]),
        detail(2, "core/lib/1/20230101000000", channels=["unstable"]),
        detail(3, "core/z/1/20240101000000", registry="mirror"),
        detail(4, "core/a/1/20240101000000", registry="mirror", channels=["unstable"]),
    ])
    regs = registries(spark)
    plan = sync.mirror_sync_plan(catalog, regs, on_foreign="demote")
    mirror = catalog.where(F.col("registry") == "mirror").select("registry", "ident", "target", "channels")
    upstream_rows = catalog.where(F.col("registry") == "public").select(F.lit("mirror").alias("registry"), "ident", "target")
    after = apply_actions(mirror, plan.actions, upstream_rows)
    assert collect(after, "ident", "channels") == [
        ("core/a/1/20240101000000", ["stable", "unstable"]),
        ("core/lib/1/20230101000000", ["unstable"]),
        ("core/z/1/20240101000000", ["unstable"]),
    ]
    again = apply_actions(after, plan.actions, upstream_rows)
    assert collect(again, "ident", "channels") == collect(after, "ident", "channels")
    next_catalog = (
        catalog.where(F.col("registry") == "public").select("registry", "ident", "target", "channels")
        .unionByName(after)
        .join(catalog.drop("channels").dropDuplicates(["ident", "target"]).drop("registry"), ["ident", "target"])
    )
    second = sync.mirror_sync_plan(next_catalog, regs, on_foreign="demote")
    assert second.actions.count() == 0


def test_channel_move_keeps_unstable_and_moves_to_destination(spark):
    catalog = catalog_of(spark, [
        detail(1, "o/a/1/20240101000000", channels=["unstable", "stable", "channel", "base"]),
    ])
    lines = frame(spark, "seed_lines", [
        {"line_id": 1, "file_name": "moves_x86_64-linux_stable", "line_no": 1, "line": "o/a"},
        {"line_id": 2, "file_name": "moves_x86_64-linux_stable", "line_no": 2, "line": "o/a"},
        {"line_id": 3, "file_name": "moves_x86_64-linux_stable", "line_no": 3, "line": "o/nothing"},
    ])
    actions, unknown = sync.channel_move_plan(catalog, lines, "public", "moves", "base")
    assert collect(actions, "phase", "action", "channel") == [
        (1, "demote", "base"), (1, "demote", "channel"), (1, "demote", "stable"), (2, "promote", "base")
    ]
    assert collect(unknown, "seed") == [("o/nothing",)]
    after = apply_actions(catalog.select("registry", "ident", "target", "channels"), actions, catalog.limit(0).select("registry", "ident", "target"))
    assert after.collect()[0]["channels"] == ["base", "unstable"]


def test_promote_of_unknown_release_adds_nothing(spark):
    catalog = catalog_of(spark, [detail(1, "o/a/1/20240101000000", registry="mirror")])
    actions = spark.createDataFrame(
        [("mirror", 3, "promote", "o/ghost/1/20240101000000", "x86_64-linux", "stable")],
        "registry string, phase int, action string, ident string, target string, channel string",
    )
    after = apply_actions(catalog.select("registry", "ident", "target", "channels"), actions, catalog.limit(0).select("registry", "ident", "target"))
    assert collect(after, "ident") == [("o/a/1/20240101000000",)]


def test_refresh_keeps_only_strictly_newer_upstream(spark):
    up = "core/p/1/20240101000200"
    rows = [detail(1, up)]
    for i, (reg, rel) in enumerate([("m100", "20240101000100"), ("m200", "20240101000200"), ("m300", "20240101000300")]):
        rows.append(detail(10 + i, f"core/p/0/{rel}", registry=reg))
    catalog = catalog_of(spark, rows)
    regs = registries(spark, mirrors=("none", "m100", "m200", "m300"))
    base = spark.createDataFrame([("p", "x86_64-linux")], "name string, target string")
    plan = sync.refresh_plan(base, catalog, regs)
    assert collect(plan.where("action = 'upload'"), "registry") == [("m100",), ("none",)]


def test_ident_sort_is_by_bytes_of_the_joined_text(spark):
    catalog = catalog_of(spark, [
        detail(1, "core/a/1/20240101000000"), detail(2, "core/a-b/1/20240101000000"), detail(3, "core/R/1/20240101000000"),
    ])
    lists = sync.airgap_package_lists(catalog)
    assert [r["ident"] for r in lists.collect()] == [
        "core/R/1/20240101000000", "core/a-b/1/20240101000000", "core/a/1/20240101000000"
    ]


def test_channel_history_reports_changes_only(spark):
    rows = [
        detail(1, "o/a/1/20240101000000", channels=["unstable"], fetched=0),
        detail(2, "o/a/1/20240101000000", channels=["unstable"], fetched=1),
        detail(3, "o/a/1/20240101000000", channels=["stable", "unstable"], fetched=2),
        detail(4, "o/a/1/20240101000000", channels=["stable"], fetched=3),
    ]
    hist = cat.channel_change_history(det.load_package_details(frame(spark, "pkg_details", rows)))
    assert collect(hist, "detail_id", "added", "removed") == [
        (1, ["unstable"], []), (3, ["stable"], []), (4, [], ["unstable"])
    ]
