"""Sinks: reject and release tables, snapshots, plan runs, seed-list files, ingestion."""

import os

from depotlens import jobs
from depotlens.operators import catalog as cat
from depotlens.operators import changes, seeds
from depotlens.plans import sync
from depotlens.sources import details as det
from depotlens.sources.files import read_seed_files
from depotlens.sources.seeds import parse_seed_lists
from depotlens.tables import read_table


def test_details_and_snapshot_tables(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, "pkg_details")
    det.save_package_details(raw, f"{scratch}/releases", f"{scratch}/rejects")
    releases, rejects = spark.read.parquet(f"{scratch}/releases"), spark.read.parquet(f"{scratch}/rejects")
    assert releases.count() + rejects.count() == raw.select("detail_id").distinct().count()
    assert releases.join(rejects, "detail_id").count() == 0
    snapshot = cat.current_package_catalog(raw)
    cat.write_snapshot(snapshot, f"{scratch}/snap")
    folders = sorted(d for d in os.listdir(f"{scratch}/snap") if d.startswith("registry="))
    assert len(folders) == snapshot.select("registry").distinct().count()
    assert spark.read.parquet(f"{scratch}/snap").count() == snapshot.count()


def test_sync_run_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    plan = sync.mirror_sync_plan(jobs.current_package_catalog(spark, root), read_table(spark, root, "registries"))
    plan.write(f"{scratch}/run-1")
    assert sorted(os.listdir(f"{scratch}/run-1")) == ["actions", "failures", "unknown_dependencies"]
    failed = {r["registry"] for r in spark.read.parquet(f"{scratch}/run-1/failures").collect()}
    acted = {r["registry"] for r in spark.read.parquet(f"{scratch}/run-1/actions").select("registry").distinct().collect()}
    assert failed and not (failed & acted)


def test_seed_list_files(spark, data_dir, scratch):
    lists = jobs.derive_seed_lists(spark, f"{data_dir}/sf0.01")
    seeds.write_seed_lists(lists, f"{scratch}/lists")
    names = sorted(d[len("file="):] for d in os.listdir(f"{scratch}/lists") if d.startswith("file="))
    expected = sorted({f"core_{r['list_name']}_{r['target']}_stable" for r in lists.collect()})
    assert names == expected
    folder = f"{scratch}/lists/file={names[0]}"
    text = open(f"{folder}/{names[0]}").read()
    lines = text.split("\n")
    assert lines[-1] == "" and lines[:-1] == sorted(lines[:-1])
    back = parse_seed_lists(read_seed_files(spark, f"{scratch}/lists"))
    assert sorted((r["list_name"], r["target"], r["origin"], r["name"]) for r in back.collect()) == sorted(
        (f"core_{r['list_name']}", r["target"], r["origin"], r["name"]) for r in lists.collect()
    )


def test_ingestion_adds_accepted_uploads(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    catalog = jobs.current_package_catalog(spark, root)
    result, added = changes.ingest_uploads(
        read_table(spark, root, "upload_requests"), read_table(spark, root, "registries"),
        read_table(spark, root, "origins"), read_table(spark, root, "origin_keys"), catalog,
    )
    after = changes.ingested_snapshot(catalog, added)
    accepted = result.where("status = 'accepted'").count()
    assert after.count() == catalog.count() + accepted
    assert result.where("status = 'rejected' and size(violations) = 0").count() == 0
