"""Artifact checksums and embedded dependencies, sinks, and bundle export and import."""

import hashlib
import io
import os
import tarfile

from depotlens import jobs
from depotlens.operators.bundle import artifact_catalog_verification
from depotlens.operators.catalog import current_package_catalog
from depotlens.plans import bundles, sync
from depotlens.sources import artifacts as art
from depotlens.sources.files import read_artifact_folder
from depotlens.tables import read_table
from tests.rows import collect, detail, frame


def hart(tdeps: bytes | None, nested: bool = False) -> bytes:
    """A made-up artifact: five header lines, then an xz tar (optionally holding TDEPS)."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:xz") as tar:
        members = {"hab/pkgs/o/a/1/1/IDENT": b"o/a/1/1\n"}
        if tdeps is not None:
            members["hab/pkgs/o/a/1/1/TDEPS" if nested else "TDEPS"] = tdeps
        for name, body in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))
    return b"HART-1\no-20240101000000\nBLAKE2b\nsignature\n\n" + buf.getvalue()


def artifact_rows(spark, files):
    rows = [
        {"artifact_id": i, "path": f"/store/{name}", "file_name": name, "length": len(body),
         "modified_at": None, "content": body}
        for i, (name, body) in enumerate(files)
    ]
    return frame(spark, "artifacts", rows)


def test_embedded_dependencies_and_rejects(spark):
    good = hart(b"core/b/1/20240101000000\r\n\r\n  core/c/2/20240101000000  \r\n", nested=True)
    files = [("a.hart", good), ("none.hart", hart(None)), ("cut.hart", good[:-40]), ("page.hart", b"<html>error</html>")]
    df = artifact_rows(spark, files)
    assert collect(art.artifact_dependencies(df), "file_name", "position", "dep_ident") == [
        ("a.hart", 1, "core/b/1/20240101000000"), ("a.hart", 2, "core/c/2/20240101000000")
    ]
    assert collect(art.artifact_rejects(df), "file_name") == [("cut.hart",), ("page.hart",)]
    inventory = {r["file_name"]: r["header_ok"] for r in art.artifact_inventory(df).collect()}
    assert inventory == {"a.hart": True, "none.hart": True, "cut.hart": True, "page.hart": False}


def test_embedded_dependencies_against_the_catalog(spark):
    b, c, d = (f"core/{n}/1/20240101000000" for n in "bcd")
    names = {n: f"core/{n}/1/20240101000000" for n in ("same", "differs", "bare", "broken")}
    entries = [detail(i, t, tdeps=[] if n == "bare" else [b, c]) for i, (n, t) in enumerate(names.items())]
    catalog = current_package_catalog(frame(spark, "pkg_details", entries))
    texts = {n: hart("\n".join(deps).encode()) for n, deps in (("same", [c, b, b]), ("differs", [b, d]))}
    texts |= {"bare": hart(None), "broken": b"<html>error</html>"}
    df = artifact_rows(spark, [(f"core-{n}-1-20240101000000-x86_64-linux.hart", body) for n, body in texts.items()])
    found = artifact_catalog_verification(art.scan_artifact_dependencies(df), df, catalog)
    assert collect(found, "ident", "status", "extra", "missing") == sorted([
        (names["same"], "ok", 0, 0), (names["differs"], "mismatch", 1, 1),
        (names["bare"], "ok", 0, 0), (names["broken"], "unreadable", 0, 2),
    ])


def test_checksums_equal_hashlib(spark, data_dir):
    table = read_table(spark, f"{data_dir}/sf0.001", "artifacts")
    expected = {r["path"]: hashlib.blake2b(bytes(r["content"]), digest_size=32).hexdigest() for r in table.collect()}
    got = {r["path"]: r["checksum"] for r in art.artifact_checksums(table).collect()}
    assert got == expected


def test_package_lists_one_file_per_target(spark, scratch):
    lists = spark.createDataFrame(
        [("x86_64-linux", "o/b/1/1"), ("x86_64-linux", "o/B/1/1"), ("x86_64-windows", "o/a/1/1")],
        "target string, ident string",
    )
    out = os.path.join(scratch, "lists")
    sync.write_package_lists(lists, out)
    names = sorted(d.removeprefix("file=") for d in os.listdir(out) if d.startswith("file="))
    assert names == ["package_list_x86_64-linux.txt", "package_list_x86_64-windows.txt"]
    assert open(os.path.join(out, f"file={names[0]}", names[0])).read() == "o/B/1/1\no/b/1/1\n"


def test_sorted_list_is_one_terminated_file(spark, scratch):
    df = spark.createDataFrame([(f"o/p{i}/1/1",) for i in range(50)], "ident string").repartition(5)
    out = os.path.join(scratch, "deps")
    sync.write_sorted_list(df, "ident", out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(out, parts[0])).read()
    assert text == "".join(f"{v}\n" for v in sorted(f"o/p{i}/1/1" for i in range(50)))


def test_stored_files_are_copied_in_pieces(spark, scratch):
    """Files are copied from their paths, whatever their size, and checked again on import."""
    store, bodies = f"{scratch}/store/a folder", {"a.hart": os.urandom(100_001), "b.hart": b"y", "c.hart": b"x" * 4096}
    os.makedirs(store)
    for name, body in bodies.items():
        with open(f"{store}/{name}", "wb") as file:
            file.write(body)
    files = read_artifact_folder(spark, f"{scratch}/store").drop("content")
    wanted = [("core", f"core/{n}/1/1", "x86_64-linux", f"{n}.hart") for n in "abcd"]
    manifest = spark.createDataFrame(wanted, "origin string, ident string, target string, file_name string")
    no_keys = spark.createDataFrame([], "registry string, origin string, kind string, revision string, file_name string")
    found = {r.bundle_path: (r.status, r.checksum) for r in bundles.export_bundle(manifest, files, no_keys, f"{scratch}/out", "1").collect()}
    sums = {f"harts/{n}": ("copied", hashlib.blake2b(body, digest_size=32).hexdigest()) for n, body in bodies.items()}
    assert found == sums | {"harts/d.hart": ("missing", None)}
    pieces = bundles.copy_files(files.selectExpr("path as source_path", "file_name as bundle_path"), f"{scratch}/copy", chunk=4096)
    assert {(f"harts/{r.bundle_path}", ("copied", r.checksum)) for r in pieces.collect()} == set(sums.items())
    for name, body in bodies.items():
        assert open(f"{scratch}/out/1/harts/{name}", "rb").read() == open(f"{scratch}/copy/{name}", "rb").read() == body

    with open(f"{scratch}/out/1/harts/c.hart", "ab") as file:
        file.write(b"damage made for this test")
    _, actions = bundles.import_bundle(spark, f"{scratch}/out", "m1", no_keys)
    status = {r.ident: r.status for r in actions.where("action = 'upload'").collect()}
    assert status == {"core/a/1/1": "ok", "core/b/1/1": "ok", "core/c/1/1": "failed"}


def test_files_with_very_long_names_are_bundled(spark, scratch):
    """File systems take names of up to 255 bytes; versions with build details can fill them."""
    name = f"core-a-1.0.0+build.{'c' * 198}-20240101000000-x86_64-linux.hart"
    assert len(name) == 250
    manifest = spark.createDataFrame([("core", "core/a/1/1", "x86_64-linux", name)], "origin string, ident string, target string, file_name string")
    no_keys = spark.createDataFrame([], "registry string, origin string, kind string, revision string, file_name string")
    held = artifact_rows(spark, [(name, b"body made up for this test")])
    assert collect(bundles.export_bundle(manifest, held, no_keys, f"{scratch}/out", "1"), "status") == [("copied",)]
    assert os.listdir(f"{scratch}/out/1/harts") == [name]

    stored = read_artifact_folder(spark, f"{scratch}/out/1/harts").drop("content")
    assert collect(bundles.export_bundle(manifest, stored, no_keys, f"{scratch}/copy", "1"), "status") == [("copied",)]
    assert os.listdir(f"{scratch}/copy/1/harts") == [name]


def test_files_with_very_long_names_are_imported(spark, scratch):
    name = f"core-a-1.0.0+build.{'c' * 198}-20240101000000-x86_64-linux.hart"
    manifest = spark.createDataFrame([("core", "core/a/1/1", "x86_64-linux", name)], "origin string, ident string, target string, file_name string")
    no_keys = spark.createDataFrame([], "registry string, origin string, kind string, revision string, file_name string")
    bundles.export_bundle(manifest, artifact_rows(spark, [(name, b"body made up for this test")]), no_keys, f"{scratch}/out", "1")
    _, actions = bundles.import_bundle(spark, f"{scratch}/out", "m1", no_keys)
    assert collect(actions, "action", "status") == [("promote", "ok"), ("upload", "ok")]


def test_export_then_import_keeps_checksums(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    out = os.path.join(scratch, "bundles")
    first = {r["bundle_path"]: r for r in jobs.export_bundle(spark, root, out=out).collect()}
    again = {r["bundle_path"]: r for r in jobs.export_bundle(spark, root, out=out).collect()}
    assert first == again
    stamp = open(os.path.join(out, bundles.LATEST_MARKER)).read().strip()
    folder = os.path.join(out, stamp)
    copied = [r for r in first.values() if r["kind"] == "artifact" and r["status"] == "copied"]
    assert copied and all(
        hashlib.blake2b(open(os.path.join(folder, r["bundle_path"]), "rb").read(), digest_size=32).hexdigest() == r["checksum"]
        for r in copied
    )
    keys = read_table(spark, root, "origin_keys")
    load, actions = bundles.import_bundle(spark, out, "airgap-1", keys)
    bundles.save_import(load, actions, f"{scratch}/import")
    saved = spark.read.parquet(f"{scratch}/import/keys")
    assert saved.columns == ["registry", "origin", "revision", "created_at"]
    held = {(r["origin"], r["revision"]) for r in keys.where("registry = 'airgap-1' and kind = 'public'").collect()}
    in_bundle = {p[len("keys/"):-len(".pub")] for p in first if p.startswith("keys/")}
    assert {f"{r['origin']}-{r['revision']}" for r in saved.collect()} == in_bundle - {f"{o}-{v}" for o, v in held}
    assert actions.where("status <> 'ok'").count() == 0
    assert actions.where("action = 'upload'").count() == len(copied)
    victim = os.path.join(folder, copied[0]["bundle_path"])
    with open(victim, "ab") as fh:
        fh.write(b"tampered")
    _load, actions = bundles.import_bundle(spark, folder, "airgap-1", keys)
    assert actions.where("status = 'failed'").count() == 1
    assert actions.where("status = 'failed' and action = 'promote'").count() == 0
