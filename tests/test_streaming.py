"""Streaming jobs end where the batch jobs end, across out-of-order files and restarts."""

import os
import time

import pytest
from pyspark.sql import functions as F

from depotlens import jobs
from depotlens.operators.catalog import current_package_catalog
from depotlens.operators.changes import apply_actions
from depotlens.plans.sync import mirror_sync_plan
from depotlens.streaming import sync as stream_sync
from depotlens.streaming import uploads as stream_uploads
from depotlens.tables import read_table
from depotlens.testing import spark_rows
from tests.rows import BASE_TIME, detail, frame, registries


def split_table(spark, root, table, key, folder, parts=3):
    """The table as several files, newest rows first, so that rows arrive out of order."""
    df = read_table(spark, root, table)
    for i in reversed(range(parts)):
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.parquet(os.path.join(folder, f"part{parts - i}"))
    return [os.path.join(folder, f"part{parts - i}") for i in reversed(range(parts))]


def test_incremental_sync_survives_a_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    staged = os.path.join(scratch, "staged")
    split_table(spark, root, "pkg_details", "detail_id", staged)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    regs = read_table(spark, root, "registries")
    parts = sorted(os.listdir(staged))
    for n, part in enumerate(parts):
        for f in os.listdir(os.path.join(staged, part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, part, f), os.path.join(incoming, f"{part}-{f}"))
        q = stream_sync.incremental_sync(spark, incoming, regs, out, ckpt)
        q.awaitTermination()
    got = spark_rows(stream_sync.current_snapshot(spark, out))
    assert got == spark_rows(jobs.apply_actions(spark, root))
    assert len(os.listdir(os.path.join(out, "snapshots"))) >= len(parts)


def test_a_batch_rewrites_only_what_it_changes(spark, scratch):
    """A dependency that arrives after its root is uploaded then, and other packages keep their files."""
    root, lib = "core/app/1/20240101000000", "core/lib/1/20240101000000"
    others = [detail(10 + i, f"core/p{i}/1/20240101000000") for i in range(12)]
    regs = registries(spark, ["m1"])
    batches = [
        [detail(1, root, tdeps=[lib]), detail(2, "core/old/1/20230101000000", registry="m1"), *others],
        [detail(3, lib, channels=["unstable"], fetched=1)],
        [detail(4, root, channels=["unstable"], fetched=2), detail(5, root, tdeps=[lib], fetched=1)],  # withdrawn; a late row
    ]
    out, seen, sizes = os.path.join(scratch, "out"), [], []
    for number, rows in enumerate(batches):
        batch = frame(spark, "pkg_details", rows)
        for _ in range(2 if number == 1 else 1):  # a batch replayed after a failure changes nothing
            stream_sync.sync_batch(batch, number, out, regs, ["core"], "stable", ["x86_64-linux"], buckets=256)
        seen += rows
        catalog = current_package_catalog(frame(spark, "pkg_details", seen))
        plan = mirror_sync_plan(catalog, regs, targets=["x86_64-linux"], on_foreign="demote").actions
        expected = apply_actions(catalog.where("registry = 'm1'").select("registry", "ident", "target", "channels"), plan)
        assert spark_rows(stream_sync.current_snapshot(spark, out)) == spark_rows(expected)
        sizes.append(sum(name.startswith("bucket=") for name in os.listdir(f"{out}/snapshots/batch_id={number}")))
    assert sizes[0] >= 12 and sizes[1] == 1 and sizes[2] == 0  # nothing is left to hold of the withdrawn release
    held = {r.ident for r in stream_sync.current_snapshot(spark, out).collect()}
    assert root not in held and lib not in held and len(held) == 13
    with pytest.raises(ValueError):
        stream_sync.sync_batch(batch, 3, out, regs, ["core"], "stable", None, buckets=8)


def test_streaming_upload_audit_matches_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    incoming = os.path.join(scratch, "uploads")
    split_table(spark, root, "upload_requests", "upload_id", os.path.join(scratch, "staged"))
    os.makedirs(incoming)
    out, ckpt = os.path.join(scratch, "violations"), os.path.join(scratch, "ckpt")
    args = (read_table(spark, root, "registries"), read_table(spark, root, "origins"), read_table(spark, root, "origin_keys"))
    staged = os.path.join(scratch, "staged")
    for part in sorted(os.listdir(staged)):
        for f in os.listdir(os.path.join(staged, part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, part, f), os.path.join(incoming, f"{part}-{f}"))
        stream_uploads.streaming_upload_audit(spark, incoming, *args, out, ckpt).awaitTermination()
    # A repeated request arriving in a later file adds nothing.
    again = read_table(spark, root, "upload_requests").limit(20)
    again.coalesce(1).write.parquet(os.path.join(scratch, "repeat"))
    for f in os.listdir(os.path.join(scratch, "repeat")):
        if f.endswith(".parquet"):
            os.link(os.path.join(scratch, "repeat", f), os.path.join(incoming, f"repeat-{f}"))
    stream_uploads.streaming_upload_audit(spark, incoming, *args, out, ckpt).awaitTermination()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(jobs.upload_audit(spark, root))


def test_upload_ids_are_forgotten_after_the_repeat_window(spark, scratch):
    """Repeats within the window add nothing; state does not grow with all ids ever seen."""
    incoming, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    static = (registries(spark, ["m1"]), frame(spark, "origins", []), frame(spark, "origin_keys", []))

    def run(ids, window):
        rows = [{"upload_id": i, "registry": "m1", "origin": "o", "target": "x86_64-linux", "requested_at": BASE_TIME} for i in ids]
        frame(spark, "upload_requests", rows).coalesce(1).write.mode("append").parquet(incoming)
        query = stream_uploads.streaming_upload_audit(spark, incoming, *static, out, ckpt, repeat_window=window)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    def unknown():
        return sorted(r.upload_id for r in spark.read.parquet(out).where("violation = 'unknown_origin'").collect())

    assert run([*range(50), 7], "5 seconds") == 50
    run([3, 4, 50], "5 seconds")
    assert unknown() == [*range(51)]
    time.sleep(11)
    assert run([51], "5 seconds") <= 2
    run([3], "5 seconds")
    assert unknown() == sorted([*range(52), 3])


@pytest.mark.parametrize("parts", [1, 3])
def test_registered_streams_read_tables_of_any_number_of_files(spark, data_dir, scratch, parts):
    source, root = f"{data_dir}/sf0.001", os.path.join(scratch, "tables")
    os.makedirs(root)
    for name in os.listdir(source):
        os.symlink(f"{source}/{name}", f"{root}/{name}")
    if parts > 1:
        for table in ("pkg_details", "upload_requests"):
            os.unlink(f"{root}/{table}.parquet")
            read_table(spark, source, table).repartition(parts).write.parquet(f"{root}/{table}.parquet")
    assert spark_rows(jobs.incremental_sync(spark, root)) == spark_rows(jobs.apply_actions(spark, source))
    assert spark_rows(jobs.streaming_upload_audit(spark, root)) == spark_rows(jobs.upload_audit(spark, source))
