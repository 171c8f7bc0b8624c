"""Exporting an offline bundle to a folder and planning its import into a mirror.

A bundle folder ``<out>/<stamp>/`` holds ``harts/<file_name>`` artifacts,
``keys/<origin>-<revision>.pub`` public keys and ``manifest.parquet``.  The
marker ``<out>/LATEST`` names the newest bundle and is written only after
every file is in place.  Files are written on the executors (one task per
batch of rows), each to a temporary name and then renamed, so a retried
task or a rerun rewrites the same bundle.  Stored artifacts are copied and
checked piece by piece, so their size does not matter.  ``out`` is a folder that every
executor can reach, on a mount or in a store that Arrow supports.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.idents import release_time
from depotlens.operators.reconcile import mirror_pairs
from depotlens.sources.artifacts import blake2b_hex
from depotlens.tables import broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATEST_MARKER = "LATEST"
MANIFEST_DIR = "manifest.parquet"
KEY_FILE_HEADER = "SIG-PUB-1"
CHUNK_BYTES = 8 << 20
BUNDLE_COLUMNS = ["kind", "bundle_path", "source_path", "status", "checksum"]


def key_file_bytes(origin: str | F.Column = "origin", revision: str | F.Column = "revision") -> F.Column:
    """Contents written for a public key: its header lines (the tables carry no key material)."""
    text = F.concat(F.lit(KEY_FILE_HEADER + "\n"), F.col(origin) if isinstance(origin, str) else origin,
                    F.lit("-"), F.col(revision) if isinstance(revision, str) else revision, F.lit("\n"))
    return F.encode(text, "UTF-8")


def open_folder(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; an unsupported scheme raises an error."""
    scheme, colon, rest = folder.rstrip("/").partition(":")
    if not colon:
        return arrow_fs.LocalFileSystem(), scheme
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return arrow_fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _part_of(files: arrow_fs.FileSystem, path: str) -> str:
    """A new name beside ``path`` for a file while it is written; file names may be as long as stores allow."""
    folder = path.rpartition("/")[0]
    files.create_dir(folder, recursive=True)
    return f"{folder}/.part-{uuid.uuid4().hex}"


def _write_atomic(files: arrow_fs.FileSystem, path: str, data: bytes) -> None:
    part = _part_of(files, path)
    with files.open_output_stream(part) as out:
        out.write(data)
    files.move(part, path)


def _writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = open_folder(folder)
        for pdf in batches:
            sums = []
            for rel, content in zip(pdf["bundle_path"], pdf["content"]):
                data = bytes(content)
                _write_atomic(files, f"{base}/{rel}", data)
                sums.append(blake2b_hex(data))
            yield pd.DataFrame({"bundle_path": pdf["bundle_path"], "checksum": sums})

    return write


def write_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``content`` to ``bundle_path`` below ``folder``, on the executors; lazily gives each file's checksum."""
    open_folder(folder)
    return rows.select("bundle_path", "content").mapInPandas(_writer(folder), "bundle_path string, checksum string")


def _stream_file(source: tuple[arrow_fs.FileSystem, str], out: pa.NativeFile | None, chunk: int) -> str:
    """BLAKE2b-256 of a stored file, which is also written to ``out`` if given."""
    digest = hashlib.blake2b(digest_size=32)
    with source[0].open_input_stream(source[1]) as stream:
        while data := stream.read(chunk):
            digest.update(data)
            if out is not None:
                out.write(data)
    return digest.hexdigest()


def _opener():
    """Opens stored files; files of one folder share their connection."""
    open_once = lru_cache(64)(open_folder)

    def find(path: str) -> tuple[arrow_fs.FileSystem, str]:
        folder, _, name = path.rpartition("/")
        files, base = open_once(folder)
        return files, f"{base}/{name}"

    return find


def copy_files(rows: DataFrame, folder: str, chunk: int = CHUNK_BYTES) -> DataFrame:
    """Copy each ``source_path`` to ``bundle_path`` below ``folder``; lazily gives each file's checksum.

    Executors hold ``chunk`` bytes of a file at a time.
    """
    open_folder(folder)

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (files, base), find = open_folder(folder), _opener()
        for pdf in batches:
            sums = []
            for source, rel in zip(pdf["source_path"], pdf["bundle_path"]):
                path = f"{base}/{rel}"
                part = _part_of(files, path)
                with files.open_output_stream(part) as out:
                    sums.append(_stream_file(find(source), out, chunk))
                files.move(part, path)
            yield pd.DataFrame({"bundle_path": pdf["bundle_path"], "checksum": sums})

    # Rows are tiny, whatever their files weigh: a set number of parts keeps them spread.
    parts = 4 * rows.sparkSession.sparkContext.defaultParallelism
    return rows.select("source_path", "bundle_path").repartition(parts, "bundle_path").mapInPandas(copy, "bundle_path string, checksum string")


def stored_checksums(files: DataFrame, chunk: int = CHUNK_BYTES) -> DataFrame:
    """``path`` and BLAKE2b-256 ``checksum`` of stored files, read in pieces of ``chunk`` bytes."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = _opener()
        for pdf in batches:
            yield pdf.assign(checksum=[_stream_file(find(path), None, chunk) for path in pdf["path"]])

    return files.select("path").mapInPandas(check, "path string, checksum string")


def write_key_files(keys: DataFrame, folder: str) -> int:
    """Write each intact key (``key_text`` set) as ``<registry>/<origin>-<revision>.pub``; returns how many there are."""
    name = F.concat("registry", F.lit("/"), "origin", F.lit("-"), "revision", F.lit(".pub"))
    rows = keys.where(F.col("key_text").isNotNull())
    return write_files(rows.select(name.alias("bundle_path"), F.encode("key_text", "UTF-8").alias("content")), folder).count()


def bundle_stamp(catalog: DataFrame) -> str:
    """A stamp fixed by the data (newest fetch time), so a rerun names the same bundle."""
    newest = catalog.agg(F.date_format(F.max("fetched_at"), "yyyyMMddHHmmss").alias("s")).first()["s"]
    return newest or "00000000000000"


def export_bundle(
    manifest: DataFrame,
    artifacts: DataFrame,
    key_revisions: DataFrame,
    out: str,
    stamp: str,
    registry: str = "public",
) -> DataFrame:
    """Write the bundle and its manifest, mark it latest, and return the manifest rows.

    One row per manifest entry (``artifact``: copied from the smallest path
    holding its file name, or ``missing``) and per public key revision of the
    manifest's origins (``key``).  ``artifacts`` without a column ``content`` are
    files, which executors copy from their ``path``.  Otherwise bytes are read only
    for chosen paths: the path list is broadcast when proven small, so ``content``
    is never shuffled in the common case.
    """
    spark = manifest.sparkSession
    folder = f"{out.rstrip('/')}/{stamp}"
    files, base = open_folder(out)
    for sub in ("harts", "keys"):
        files.create_dir(f"{base}/{stamp}/{sub}", recursive=True)
    chosen = (
        manifest.select("ident", "target", "file_name")
        .join(artifacts.groupBy("file_name").agg(F.min("path").alias("source_path")), "file_name", "left")
    )
    name = F.concat(F.lit("harts/"), F.col("file_name")).alias("bundle_path")
    found = chosen.where(F.col("source_path").isNotNull())
    if "content" in artifacts.columns:
        picked_paths = broadcast_if_small(found.select(F.col("source_path").alias("path")).distinct())
        copied = write_files(artifacts.join(picked_paths, "path", "left_semi").select(name, "content"), folder)
    else:
        copied = copy_files(found.select("source_path", name).distinct(), folder)
    origins = manifest.select("origin").distinct()
    pub = (
        key_revisions.where((F.col("registry") == registry) & (F.col("kind") == "public"))
        .join(origins, "origin", "left_semi")
        .select("origin", "revision", "file_name")
    )
    key_rows = pub.select(
        F.concat(F.lit("keys/"), F.col("origin"), F.lit("-"), F.col("revision"), F.lit(".pub")).alias("bundle_path"),
        key_file_bytes().alias("content"),
    )
    written = copied.unionByName(write_files(key_rows, folder)).cache()
    written.count()
    artifact_rows = chosen.select(
        F.lit("artifact").alias("kind"),
        F.concat(F.lit("harts/"), F.col("file_name")).alias("bundle_path"),
        "source_path",
        F.when(F.col("source_path").isNotNull(), F.lit("copied")).otherwise(F.lit("missing")).alias("status"),
        "ident", "target",
    )
    key_manifest = pub.select(
        F.lit("key").alias("kind"),
        F.concat(F.lit("keys/"), F.col("origin"), F.lit("-"), F.col("revision"), F.lit(".pub")).alias("bundle_path"),
        F.col("file_name").alias("source_path"),
        F.lit("copied").alias("status"),
        F.lit(None).cast("string").alias("ident"), F.lit(None).cast("string").alias("target"),
    )
    rows = artifact_rows.unionByName(key_manifest).join(written, "bundle_path", "left")
    rows.write.mode("overwrite").parquet(f"{folder}/{MANIFEST_DIR}")
    written.unpersist()
    _write_atomic(files, f"{base}/{LATEST_MARKER}", f"{stamp}\n".encode())
    return spark.read.parquet(f"{folder}/{MANIFEST_DIR}").select(*BUNDLE_COLUMNS)


def resolve_bundle(path: str) -> str:
    """The bundle folder itself, or the one the latest marker in ``path`` names."""
    files, base = open_folder(path)
    marker = f"{base}/{LATEST_MARKER}"
    if files.get_file_info(marker).type == arrow_fs.FileType.NotFound:
        return path
    with files.open_input_stream(marker) as stamp:
        return f"{path.rstrip('/')}/{stamp.read().decode().strip()}"


def import_bundle(
    spark: SparkSession,
    bundle: str,
    registry: str,
    mirror_keys: DataFrame,
    channel: str = "stable",
) -> tuple[DataFrame, DataFrame]:
    """Plan loading a bundle into ``registry``: (key revisions to load first, artifact actions).

    Every artifact file of the bundle whose (ident, target) the manifest
    lists gets an ``upload`` to ``unstable`` (phase 1) and, when its
    checksum matches the manifest, a ``promote`` to ``channel`` (phase 2);
    ``status`` is ``ok`` or ``failed`` per file.  Keys are the bundle's
    public revisions that the mirror lacks, whether or not it knows their
    origin, to be loaded before any artifact (see :func:`save_import`).
    """
    folder = resolve_bundle(bundle)
    manifest = spark.read.parquet(f"{folder}/{MANIFEST_DIR}")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.hart")
        .load(f"{folder}/harts")
    )
    sums = stored_checksums(files).select(
        F.concat(F.lit("harts/"), F.regexp_extract("path", r"([^/]+)$", 1)).alias("bundle_path"), F.col("checksum").alias("actual")
    )
    arts = manifest.where((F.col("kind") == "artifact") & (F.col("status") == "copied")).join(sums, "bundle_path")
    status = F.when(F.col("actual") == F.col("checksum"), F.lit("ok")).otherwise(F.lit("failed"))
    checked = arts.select(F.lit(registry).alias("registry"), "ident", "target", status.alias("status"))
    uploads = checked.select(
        "registry", F.lit(1).alias("phase"), F.lit("upload").alias("action"), "ident", "target",
        F.lit("unstable").alias("channel"), "status",
    )
    promotes = checked.where(F.col("status") == "ok").select(
        "registry", F.lit(2).alias("phase"), F.lit("promote").alias("action"), "ident", "target",
        F.lit(channel).alias("channel"), "status",
    )
    bundle_keys = manifest.where(F.col("kind") == "key").select(
        F.regexp_extract("bundle_path", r"^keys/(.+)-([0-9]+)\.pub$", 1).alias("origin"),
        F.regexp_extract("bundle_path", r"^keys/(.+)-([0-9]+)\.pub$", 2).alias("revision"),
    )
    held = mirror_keys.where((F.col("registry") == registry) & (F.col("kind") == "public")).select("origin", "revision")
    keys_to_load = bundle_keys.join(held, ["origin", "revision"], "left_anti").select(
        F.lit(registry).alias("registry"), "origin", "revision", release_time("revision").alias("created_at")
    )
    return keys_to_load, uploads.unionByName(promotes)


def save_import(keys_to_load: DataFrame, actions: DataFrame, path: str) -> None:
    """Write an import as the tables ``keys`` and ``actions``; keys come first, as uploads are checked against them."""
    keys_to_load.write.parquet(f"{path}/keys")
    actions.write.parquet(f"{path}/actions")


def replicate_keys(key_revisions: DataFrame, registries: DataFrame, origins: DataFrame) -> DataFrame:
    """Public key revisions each mirror lacks from its upstream, for origins it holds."""
    pub = key_revisions.where(F.col("kind") == "public")
    upstream_keys = pub.select(F.col("registry").alias("upstream"), "origin", "revision", "created_at").distinct()
    wanted = (
        upstream_keys.join(mirror_pairs(registries), "upstream")
        .join(origins.select("registry", "origin").distinct(), ["registry", "origin"], "left_semi")
    )
    held = pub.select("registry", "origin", "revision").distinct()
    return wanted.join(held, ["registry", "origin", "revision"], "left_anti").select(
        "registry", "origin", "revision", "created_at"
    )
