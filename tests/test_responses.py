"""Saved registry answers: listings with details, and public keys.  All bodies and keys are made up."""

import base64
import datetime as dt
import json

from depotlens import jobs
from depotlens.plans.bundles import write_key_files
from depotlens.sources import responses
from tests.rows import BASE_TIME, collect, frame, ident

A, B, C = (f"core/{n}/1.0/20240101000000" for n in "abc")


def answers(spark, *rows):
    """Rows of (path, body, status, crawl_id); later rows were fetched later."""
    named = [
        {"response_id": i, "crawl_id": crawl, "registry": "public", "path": path, "status": status,
         "fetched_at": BASE_TIME + dt.timedelta(minutes=i), "body": body if isinstance(body, str) else json.dumps(body)}
        for i, (path, body, status, crawl) in enumerate(rows)
    ]
    return frame(spark, "saved_responses", named + named[:1])


def page(total, *idents):
    return {"range_end": 9, "total_count": total, "data": [ident(t) for t in idents]}


def test_complete_listings_meet_the_latest_details(spark):
    stable, dev = ("/v1/depot/channels/core/stable/pkgs?range=", "/v1/depot/channels/core/dev/pkgs?range=")
    detail = {"extra": {"x": [1]}, "ident": ident(A), "target": "x86_64-linux", "package_type": "Native", "tdeps": [ident(B), ident(B)]}
    whole = json.dumps(detail)
    saved = answers(
        spark,
        (stable + "0", page(3, A, B), 200, 1), (stable + "2", page(3), 200, 1), (stable + "2", page(3, C), 200, 1),
        (dev + "0", page(2, A), 200, 1), (dev + "0", page(1, C), 200, 2),
        (f"/v1/depot/pkgs/{A}", detail | {"tdeps": None, "target": "old"}, 200, 1), (f"/v1/depot/pkgs/{A}", detail, 200, 2),
        (f"/v1/depot/pkgs/{A}", detail | {"target": "failed"}, 500, 2), (f"/v1/depot/pkgs/{A}", whole[: len(whole) - 3], 200, 2),
        (f"/v1/depot/pkgs/{B}", {}, 200, 1), (f"/v1/depot/pkgs/{B}", "null", 200, 1), (f"/v1/depot/pkgs/{B}", "<html>", 200, 1),
        (f"/v1/depot/pkgs/{B}", detail | {"ident": ident(B), "target": None}, 200, 1),
    )
    listings = responses.crawled_listings(saved)
    found = responses.crawl_to_catalog(listings, responses.crawled_releases(saved))
    none = (False, None, None, None, None)
    assert {tuple(r) for r in found.collect()} == {
        ("public", "stable", A, True, "x86_64-linux", "Native", 2, 0), ("public", "stable", B, *none),
        ("public", "stable", C, *none), ("public", "dev", C, *none),
    }
    assert collect(responses.incomplete_crawls(listings), "crawl_id", "channel", "entries", "total") == [(1, "dev", 1, 2)]
    assert collect(responses.unusable_responses(saved), "response_id", "reason") == [
        (7, "http_error"), (8, "not_json"), (9, "no_ident_or_target"), (10, "not_json"), (11, "not_json"), (12, "no_ident_or_target"),
    ]


def test_odd_parts_do_not_spoil_a_detail(spark):
    odd = {"ident": ident(A), "target": "x86_64-linux", "channels": "stable", "tdeps": ["core/b", ident(B), None, 5], "build_tdeps": {"a": 1}}
    saved = answers(
        spark, (f"/v1/depot/pkgs/{A}", odd, 200, 1), (f"/v1/depot/pkgs/{B}", odd | {"ident": B}, 200, 1),
        (f"/v1/depot/pkgs/{C}", odd | {"ident": ident(C), "channels": ["dev", 1], "package_type": 7}, 200, 1),
    )
    rows = {r.ident: r for r in responses.crawled_releases(saved).collect()}
    assert sorted(rows) == [A, C]
    assert rows[A].channels is None and rows[A].build_tdeps is None and len(rows[A].tdeps) == 4 and rows[A].tdeps[1].name == "b"
    assert rows[C].channels == ["dev", "1"] and rows[C].package_type == "7"
    assert collect(responses.unusable_responses(saved), "response_id", "reason") == [(1, "no_ident_or_target")]


def test_keys_are_intact_damaged_or_missing(spark, scratch):
    revisions = ["20240101000000", "20240102000000", "20249999999999"]
    locations = [f"/origins/core/keys/{r}" for r in revisions]
    text = f"SIG-PUB-1\ncore-{revisions[0]}\n\n{base64.b64encode(bytes(32)).decode()}\n"
    saved = answers(
        spark,
        ("/v1/depot/origins/core/keys", [{"location": x} for x in [*locations, "/elsewhere", None]], 200, 1),
        ("/v1/depot/origins/core/keys", '[{"location": ', 200, 1),
        ("/v1/depot" + locations[0], text, 200, 1), ("/v1/depot" + locations[0], text[:-5], 200, 1),
        ("/v1/depot" + locations[1], text, 200, 1), ("/v1/depot" + locations[2], text, 404, 1),
    )
    found = responses.collect_origin_keys(saved)
    assert {(r["revision"], r["created_at"] is None, r["status"], r["key_text"]) for r in found.collect()} == {
        (revisions[0], False, "ok", text), (revisions[1], False, "damaged", None), (revisions[2], True, "missing", None),
    }
    assert collect(responses.unusable_responses(saved), "response_id", "reason") == [(1, "not_json")]
    assert write_key_files(found, scratch) == 1
    assert open(f"{scratch}/public/core-{revisions[0]}.pub").read() == text


def test_jobs_write_what_they_report(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    rows = jobs.crawl_to_catalog(spark, root, f"{scratch}/crawl")
    releases = spark.read.parquet(f"{scratch}/crawl/releases")
    assert rows.where("found").join(releases, ["registry", "ident"], "left_anti").isEmpty()
    assert {"channels", "tdeps", "build_tdeps"} <= set(releases.columns)
    assert not spark.read.parquet(f"{scratch}/crawl/unusable_responses").isEmpty()
    assert not spark.read.parquet(f"{scratch}/crawl/incomplete_listings").isEmpty()
