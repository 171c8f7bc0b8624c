"""Readers of seed lists, recipes, listings and keys on small rows built here."""

import datetime as dt

from depotlens.sources import keys, listings, recipes, seeds
from tests.rows import collect, frame


def test_seed_file_names_and_lines(spark):
    lines = frame(spark, "seed_lines", [
        {"line_id": 1, "file_name": "my_task_x86_64-linux_kernel2_stable", "line_no": 1, "line": "  core/Foo \r"},
        {"line_id": 2, "file_name": "my_task_x86_64-linux_kernel2_stable", "line_no": 2, "line": "# core/bar"},
        {"line_id": 3, "file_name": "my_task_x86_64-linux_kernel2_stable", "line_no": 3, "line": ""},
        {"line_id": 4, "file_name": "my_task_x86_64-linux_kernel2_stable", "line_no": 4, "line": "core"},
        {"line_id": 5, "file_name": "my_task_x86_64-linux_kernel2_stable", "line_no": 5, "line": "core//x"},
        {"line_id": 6, "file_name": "other_x86_64-linux-2_lts", "line_no": 1, "line": "a/b/1/20240101000000"},
        {"line_id": 7, "file_name": "deps_x86_64-linux_stable", "line_no": 1, "line": "a/b/1.2"},
    ])
    parsed = seeds.parse_seed_lists(lines)
    assert collect(parsed, "line_id", "list_name", "target", "channel", "origin", "name", "version", "release") == [
        (1, "my_task", "x86_64-linux-kernel2", "stable", "core", "Foo", None, None),
        (6, "other", "x86_64-linux-kernel2", "lts", "a", "b", "1", "20240101000000"),
        (7, "deps", "x86_64-linux", "stable", "a", "b", "1.2", None),
    ]
    assert collect(seeds.malformed_seed_lines(lines), "line_id") == [(4,), (5,)]


def test_recipe_names_and_targets(spark):
    # Recipe texts below are made up for the test.
    plans = frame(spark, "plan_files", [
        {"plan_id": 1, "repo": "r", "path": "foo/plan.sh", "plan_file": "plan.sh", "content": 'pkg_origin=core\npkg_name="Foo"\n'},
        {"plan_id": 2, "repo": "r", "path": "bar/plan.ps1", "plan_file": "plan.ps1",
         "content": '# pkg_name is set below\r\n$pkg_name = "Bar"\r\n'},
        {"plan_id": 3, "repo": "r", "path": "q/plan.sh", "plan_file": "plan.sh", "content": "pkg_name='q'\n"},
        {"plan_id": 4, "repo": "r", "path": "z/plan.sh", "plan_file": "plan.sh",
         "content": "# set pkg_name=wrong below\npkg_name=z\n"},
        {"plan_id": 5, "repo": "r", "path": "d/plan.sh", "plan_file": "plan.sh", "content": "pkg_name=${pkg_name:-d}\n"},
        {"plan_id": 6, "repo": "r", "path": "t/plan.txt", "plan_file": "plan.txt", "content": "pkg_name=t\n"},
        {"plan_id": 7, "repo": "r", "path": "n/plan.sh", "plan_file": "plan.sh", "content": "echo hi\n"},
        {"plan_id": 8, "repo": "r", "path": "lists/base.txt", "plan_file": "base-plans.txt",
         "content": "r/ports/foo   # keep\n\n# r/q\nr/z\n"},
    ])
    assert collect(recipes.scan_plan_names(plans), "plan_id", "name", "target") == [
        (1, "foo", "x86_64-linux"), (1, "foo", "x86_64-linux-kernel2"), (2, "bar", "x86_64-windows"),
        (3, "q", "x86_64-linux"), (3, "q", "x86_64-linux-kernel2"),
        (4, "z", "x86_64-linux"), (4, "z", "x86_64-linux-kernel2"),
    ]
    assert collect(recipes.plan_rejects(plans), "plan_id", "reason") == [
        (5, "bad_name"), (6, "unknown_plan_file"), (7, "no_name")
    ]
    assert collect(recipes.base_plans(plans), "plan_id", "target") == [
        (1, "x86_64-linux"), (1, "x86_64-linux-kernel2"), (4, "x86_64-linux"), (4, "x86_64-linux-kernel2")
    ]


def _page(page_id, fetch_id, start, n, total, channel="stable"):
    data = [{"origin": "o", "name": f"p{start + i}", "version": "1", "release": "20240101000000"} for i in range(n)]
    return {"page_id": page_id, "fetch_id": fetch_id, "registry": "public", "origin": "o", "channel": channel,
            "range_start": start, "range_end": start + n - 1, "total_count": total,
            "fetched_at": dt.datetime(2024, 1, 1), "data": data}


def test_listing_completeness(spark):
    pages = frame(spark, "listing_pages", [
        _page(1, 1, 0, 0, 0),
        _page(2, 2, 0, 50, 50),
        _page(3, 3, 0, 50, 51), _page(4, 3, 50, 1, 51), _page(4, 3, 50, 1, 51),
        _page(5, 4, 0, 50, 51),
        _page(6, 5, 0, 10, 20), _page(7, 5, 10, 5, 20), _page(8, 5, 16, 5, 20),
    ])
    status = {r["fetch_id"]: r["complete"] for r in listings.listing_status(pages).collect()}
    assert status == {1: True, 2: True, 3: True, 4: False, 5: False}
    loaded = listings.load_channel_listings(pages)
    assert loaded.count() == 50 + 51
    assert collect(loaded.where("fetch_id = 3 and position = 50"), "name") == [("p50",)]
    incomplete = listings.incomplete_listings(pages)
    assert collect(incomplete, "fetch_id", "pages", "rows_seen", "total_count") == [(4, 1, 50, 51), (5, 3, 20, 20)]


def test_key_revisions_and_times(spark):
    rows = frame(spark, "origin_keys", [
        {"key_id": 1, "registry": "public", "origin": "my-org", "kind": "public", "revision": "x",
         "file_name": "my-org-20240102030405.pub", "location": "/origins/my-org/keys/20240102030405"},
        {"key_id": 2, "registry": "public", "origin": "o", "kind": "public", "revision": "20249999999999",
         "file_name": "o-20249999999999.pub", "location": None},
        {"key_id": 2, "registry": "public", "origin": "o", "kind": "public", "revision": "20249999999999",
         "file_name": "o-20249999999999.pub", "location": None},
    ])
    got = collect(keys.read_key_revisions(rows), "origin", "revision", "created_at")
    assert got == [("my-org", "20240102030405", dt.datetime(2024, 1, 2, 3, 4, 5)), ("o", "20249999999999", None)]
