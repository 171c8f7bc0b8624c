"""Bulk uploads, upload checks before a sync, seed bundles, source trees, outdated dependencies and paths."""

import pytest

from depotlens.operators import changes
from depotlens.operators.bundle import seed_bundle
from depotlens.operators.catalog import current_package_catalog
from depotlens.plans.bundles import open_folder
from depotlens.plans.preflight import sync_preflight
from depotlens.plans.sync import mirror_sync_plan
from depotlens.sources.recipes import source_tree_packages
from tests.rows import collect, detail, frame, registries

T = "20240101000000"


def catalog_of(spark, *rows):
    return current_package_catalog(frame(spark, "pkg_details", list(rows)))


@pytest.mark.parametrize(
    "auto, force, expected",
    [(True, False, ["added", "duplicate", "exists", "added", "unreadable"]),
     (False, True, ["added", "duplicate", "replaced", "no_origin", "unreadable"])],
)
def test_bulk_upload(spark, scratch, auto, force, expected):
    held = catalog_of(spark, detail(1, f"core/b/1/{T}", registry="m"), detail(2, f"core/a/1/{T}"))
    origins = frame(spark, "origins", [{"origin_id": 1, "registry": "m", "origin": "core"}])
    names = [f"core/a/1/{T}", f"core/a/1/{T}", f"core/b/1/{T}", f"new/c/1/{T}", None]
    files = spark.createDataFrame([(f"/f{i}", n, n and "x86_64-linux") for i, n in enumerate(names)], "path string, ident string, target string")
    uploads = changes.bulk_upload(files, held, origins, "m", auto, force)
    assert collect(uploads, "path", "status", "new_origin") == [(f"/f{i}", s, i == 3 and auto) for i, s in enumerate(expected)]
    changes.save_bulk_upload(uploads, held, scratch, "m")
    after = {r["ident"]: r["channels"] for r in spark.read.parquet(f"{scratch}/catalog").collect()}
    assert after == {names[2]: ["stable", "unstable"], names[0]: ["unstable"]} | ({names[3]: ["unstable"]} if auto else {})
    assert collect(spark.read.parquet(f"{scratch}/origins"), "origin") == ([("new",)] if auto else [])
    assert collect(spark.read.parquet(f"{scratch}/unreadable"), "path") == [("/f4",)]


def test_preflight_names_each_problem_and_the_roots_it_blocks(spark):
    base, big, arm = f"core/base/1/{T}", f"core/big/1/{T}", f"core/arm/1/{T}"
    catalog = catalog_of(
        spark, detail(1, base, package_type="Native"), detail(2, big, tdeps=[base, base], size_bytes=1048577),
        detail(3, arm, target="aarch64-linux", size_bytes=1048576), detail(4, f"lib/x/1/{T}"),
        detail(5, f"core/user/1/{T}", tdeps=[f"lib/x/1/{T}"], size_bytes=None),
    )
    regs = registries(spark)
    keys = frame(spark, "origin_keys", [{"key_id": 1, "registry": "public", "origin": "core", "kind": "public", "revision": T}])
    found = sync_preflight(mirror_sync_plan(catalog, regs, on_foreign="demote").actions, catalog, regs, keys)
    assert collect(found, "ident", "problem", "roots") == [
        (arm, "target_not_enabled", 1), (base, "native_not_allowed", 1), (big, "too_large", 1), (f"lib/x/1/{T}", "no_public_key", 1),
    ]


def test_seed_bundle_keeps_lists_apart(spark):
    a, b = f"core/a/1/{T}", f"other/b/1/{T}"
    catalog = catalog_of(spark, detail(1, a, tdeps=[b, b]), detail(2, b))
    lines = [("one", "core/a"), ("one", "core/a"), ("two", "other/b"), ("two", "core/a"), ("two", "core/none")]
    seeds = frame(spark, "seed_lines", [
        {"line_id": i, "file_name": f"{f}_x86_64-linux_stable", "line_no": i, "line": text} for i, (f, text) in enumerate(lines)
    ])
    stored = frame(spark, "artifacts", [{"artifact_id": i, "path": f"/{i}", "file_name": f"other-b-1-{T}-x86_64-linux.hart"} for i in range(2)])
    bundle, unresolved = seed_bundle(seeds, catalog, stored)
    assert collect(bundle, "list_name", "ident", "is_root", "held") == [
        ("one", a, True, False), ("one", b, False, True), ("two", a, True, False), ("two", b, True, True),
    ]
    assert collect(unresolved, "line_id") == [(4,)]


def test_source_trees_take_their_own_recipes(spark):
    recipes = [
        ("plans-main", "a/plan.sh", "pkg_name=a"), ("plans-main", "a/plan.ps1", "$pkg_name='a'"), ("plans-main", "x/plan.txt", "pkg_name=x"),
        ("plans-contrib", "a/plan.sh", "pkg_name=a"), ("plans-contrib", "a/plan.ps1", "$pkg_name='A'"),
        ("plans-ops", "ports/b/plan.sh", "pkg_name=b"), ("plans-ops", "c/plan.sh", "pkg_name=c"), ("elsewhere", "d/plan.sh", "pkg_name=d"),
    ]
    plans = frame(spark, "plan_files", [
        {"plan_id": i, "repo": r, "path": p, "plan_file": p.split("/")[-1], "content": c} for i, (r, p, c) in enumerate(recipes)
    ])
    packages, rejects = source_tree_packages(plans)
    assert collect(packages, "name", "plan_file", "trees") == [("a", "plan.ps1", 2), ("a", "plan.sh", 1), ("c", "plan.sh", 1)]
    assert collect(rejects, "path", "reason") == [("x/plan.txt", "unknown_plan_file")]


def test_unknown_storage_is_refused(scratch):
    assert open_folder(f"file:{scratch}/x/")[1] == f"{scratch}/x"
    with pytest.raises(Exception, match="(?i)unrecognized|scheme"):
        open_folder("nowhere://bucket/x")
