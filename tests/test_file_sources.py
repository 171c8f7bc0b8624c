"""Folder readers give the raw-table shapes, and the jobs run on them."""

import io
import json
import os
import tarfile
from datetime import UTC, datetime

import pytest

from depotlens.schema import TABLES
from depotlens.sources import details, files, listings, recipes, seeds


def write(path, data, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as fh:
        fh.write(data)


def test_seed_files(spark, scratch):
    write(f"{scratch}/seeds/core_full_x86_64-linux_kernel2_stable", "core/a\r\ncore/b\r\n# note\r\n")
    df = files.read_seed_files(spark, f"{scratch}/seeds")
    assert df.schema.fieldNames() == TABLES["seed_lines"].fieldNames()
    assert sorted((r["line_no"], r["line"]) for r in df.collect()) == [(1, "core/a\r"), (2, "core/b\r"), (3, "# note\r")]
    parsed = seeds.parse_seed_lists(df)
    assert sorted((r["list_name"], r["target"], r["name"]) for r in parsed.collect()) == [
        ("core_full", "x86_64-linux-kernel2", "a"), ("core_full", "x86_64-linux-kernel2", "b")
    ]


def test_recipe_tree(spark, scratch):
    # Recipe texts below are made up for the test.
    write(f"{scratch}/tree/foo/plan.sh", "# a comment\npkg_name=foo\n")
    write(f"{scratch}/tree/foo/windows/plan.ps1", '$pkg_name = "foo"\r\n')
    write(f"{scratch}/tree/README.md", "pkg_name=nothing\n")
    df = files.read_recipe_tree(spark, f"{scratch}/tree", "main")
    assert sorted((r["path"], r["plan_file"]) for r in df.collect()) == [
        ("foo/plan.sh", "plan.sh"), ("foo/windows/plan.ps1", "plan.ps1")
    ]
    assert recipes.scan_plan_names(df).count() == 3


def test_artifact_and_key_folders(spark, scratch):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:xz"):
        pass
    # A made-up artifact: header lines and an empty archive.
    write(f"{scratch}/art/a/o-a-1-20240101000000-x86_64-linux.hart", b"HART-1\nx\ny\nz\n\n" + buf.getvalue(), "wb")
    arts = files.read_artifact_folder(spark, f"{scratch}/art").collect()
    assert [r["file_name"] for r in arts] == ["o-a-1-20240101000000-x86_64-linux.hart"]
    write(f"{scratch}/keys/my-org-20240102030405.pub", "made-up key")
    write(f"{scratch}/keys/my-org-20240102030405.sig.key", "made-up key")
    keys = sorted((r["origin"], r["kind"], r["location"]) for r in files.read_key_files(spark, f"{scratch}/keys", "public").collect())
    assert keys == [("my-org", "public", "/origins/my-org/keys/20240102030405"), ("my-org", "secret", None)]


def test_listing_json(spark, scratch):
    entry = {"origin": "o", "name": "a", "version": "1", "release": "20240101000000"}
    folder = f"{scratch}/pages/registry=public/origin=o/channel=stable/fetch=7"
    write(f"{folder}/page-0.json", json.dumps({"range_start": 0, "range_end": 0, "total_count": 2, "data": [entry]}))
    write(f"{folder}/page-1.json", json.dumps({"range_start": 1, "range_end": 1, "total_count": 2, "data": [entry]}))
    pages = files.read_listing_json(spark, f"{scratch}/pages")
    assert pages.schema.fieldNames() == TABLES["listing_pages"].fieldNames()
    loaded = listings.load_channel_listings(pages).collect()
    assert sorted(r["position"] for r in loaded) == [0, 1] and {r["channel"] for r in loaded} == {"stable"}


def test_listing_pages_as_the_server_sends_them(spark, scratch):
    # Made-up listings: two pages, an empty one, one whose second page failed, and an origin listing.
    def entry(i):
        return {"origin": "o", "name": f"p{i}", "version": "1", "release": "20240101000000"}

    def page(i, end, total):
        return json.dumps({"range_end": end, "total_count": total, "data": [entry(n) for n in range(i, end + 1)]}, indent=1)

    root = f"{scratch}/channels/registry=public/origin=o"
    write(f"{root}/channel=stable/page-0.json", page(0, 49, 51))
    write(f"{root}/channel=stable/page-50.json", page(50, 50, 51))
    write(f"{root}/channel=empty/page-0.json", json.dumps({"range_end": 0, "total_count": 0, "data": []}))
    write(f"{root}/channel=short/page-0.json", page(0, 49, 51))
    write(f"{root}/channel=short/page-50.json", "<html>\nbusy</html>")
    write(f"{root}/channel=failed/page-0.json", "{}")
    pages = files.read_listing_json(spark, f"{scratch}/channels")
    loaded = listings.load_channel_listings(pages).collect()
    assert sorted((r["position"], r["name"]) for r in loaded) == [(i, f"p{i}") for i in range(51)]
    assert {(r["registry"], r["origin"], r["channel"]) for r in loaded} == {("public", "o", "stable")}
    assert {r["channel"]: r["rows_seen"] for r in listings.incomplete_listings(pages).collect()} == {"short": 50, "failed": 0}

    write(f"{scratch}/origins/registry=public/origin=o/page-0.json", json.dumps({"data": [{"origin": "o", "name": "a"}]}))
    names = listings.load_origin_listings(files.read_listing_json(spark, f"{scratch}/origins")).collect()
    assert [tuple(r) for r in names] == [("public", "o", "a")]


def test_folders_of_other_registries_are_not_read(spark, scratch):
    # Made-up answers; the second registry's files are damaged, so that reading one fails.
    page = json.dumps({"range_end": 0, "total_count": 1, "data": [{"origin": "o", "name": "a"}]})
    for origin, body in (("o", page), ("other", page)):
        write(f"{scratch}/pages/registry=public/origin={origin}/channel=stable/page-0.json", body)
    write(f"{scratch}/pages/registry=broken/origin=o/channel=stable/page-0.json.gz", "not compressed")
    write(f"{scratch}/details/registry=public/fetched_at=1/a.json", "{}")
    write(f"{scratch}/details/registry=broken/fetched_at=1/a.json.gz", "not compressed")
    whole = files.read_listing_json(spark, f"{scratch}/pages")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        whole.collect()
    assert {r.origin for r in whole.where("registry = 'public'").collect()} == {"o", "other"}
    assert len(details.read_detail_json(spark, f"{scratch}/details").where("registry = 'public'").collect()) == 1

    named = files.read_listing_json(spark, f"{scratch}/pages", registry="public")
    assert len(named.inputFiles()) == 2 and {r.registry for r in named.collect()} == {"public"}
    assert len(files.read_listing_json(spark, f"{scratch}/pages", origin="other").inputFiles()) == 1
    assert len(details.read_detail_json(spark, f"{scratch}/details", registry="public").inputFiles()) == 1


def test_detail_responses(spark, scratch):
    # Made-up responses: two good ones, one without a release and an error page.
    def body(name, **more):
        return {"ident": {"origin": "o", "name": name, "version": "1", "release": "20240101000000"}, "target": "x86_64-linux", **more}

    root = f"{scratch}/details/registry=public/fetched_at=1700000000"
    needed = {"origin": "o", "name": "b", "version": "1", "release": "20240101000000"}
    write(f"{root}/a.json", json.dumps(body("a", channels=["stable"], tdeps=[needed], package_type="Standard"), indent=2))
    write(f"{root}/b.json", json.dumps(body("b")))
    write(f"{root}/c.json", "{}")
    write(f"{root}/d.json", "<html>\nbusy</html>")
    raw = details.read_detail_json(spark, f"{scratch}/details")
    assert raw.schema.fieldNames() == TABLES["pkg_details"].fieldNames()
    rows = {r["name"]: r for r in details.load_package_details(raw).collect()}
    assert sorted(rows) == ["a", "b"] and rows["a"]["detail_id"] != rows["b"]["detail_id"]
    assert rows["a"]["registry"] == "public" and rows["a"]["channels"] == ["stable"] and rows["b"]["tdeps"] == []
    assert [d["name"] for d in rows["a"]["tdeps"]] == ["b"]
    assert rows["a"]["fetched_at"].astimezone(UTC) == datetime.fromtimestamp(1700000000, UTC)
    assert sorted(r["reason"] for r in details.detail_rejects(raw).collect()) == ["no_ident", "unparseable"]
