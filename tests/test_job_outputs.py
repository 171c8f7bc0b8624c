"""Jobs leave the tables and files that they are for, and report what they could not use."""

import glob
import os

import pytest

from depotlens import jobs

TABLES = {
    "load_package_details": {"releases", "rejects"},
    "current_package_catalog": {"snapshot"},
    "dependency_inventory": {"idents"},
    "parse_seed_lists": {"malformed_lines"},
    "scan_plan_names": {"rejected_recipes"},
    "artifact_dependencies": {"scan", "unreadable"},
    "mirror_sync_plan": {"actions", "unknown_dependencies"},
    "channel_move_plan": {"unknown_idents"},
    "bundle_manifest": {"manifest", "unresolved_plans"},
    "ingest_uploads": {"requests", "snapshot", "rejects"},
    "apply_actions": {"snapshot"},
    "seed_bundle": {"unmatched_seeds"},
    "source_tree_packages": {"rejected_recipes"},
}


@pytest.mark.parametrize("name", TABLES)
def test_tables_left_behind(spark, data_dir, scratch, name):
    returned = getattr(jobs, name)(spark, f"{data_dir}/odd", f"{scratch}/out")
    assert returned.count() > 0
    for table in TABLES[name]:
        assert spark.read.parquet(f"{scratch}/out/{table}").columns


def test_unusable_input_is_reported(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    jobs.load_package_details(spark, root, f"{scratch}/details")
    assert {"unparseable", "no_ident"} <= {r.reason for r in spark.read.parquet(f"{scratch}/details/rejects").collect()}
    jobs.ingest_uploads(spark, root, f"{scratch}/ingest")
    rejects = spark.read.parquet(f"{scratch}/ingest/rejects")
    assert rejects.count() > 0 and rejects.where("size(violations) = 0").count() == 0


def test_list_files(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    lists = jobs.airgap_package_lists(spark, root, f"{scratch}/airgap").collect()
    files = {os.path.basename(f): open(f).read() for f in glob.glob(f"{scratch}/airgap/lists/file=*/package_list_*.txt")}
    targets = {r.target for r in lists}
    assert files == {f"package_list_{t}.txt": "".join(f"{r.ident}\n" for r in lists if r.target == t) for t in targets}
    inventory = jobs.dependency_inventory(spark, root, f"{scratch}/inventory").collect()
    (part,) = glob.glob(f"{scratch}/inventory/list/part-*")
    assert open(part).read() == "".join(f"{r.ident}\n" for r in inventory)
    jobs.derive_seed_lists(spark, root, f"{scratch}/seeds")
    assert glob.glob(f"{scratch}/seeds/lists/file=core_full_*_stable/core_full_*_stable")
