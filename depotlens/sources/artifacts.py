"""Artifact files: header check, checksums and the embedded dependency list.

An artifact is five header lines (the first is ``HART-1``) followed by an
xz-compressed tar.  Checksums and tar reading run in Python on the
executors through ``mapInPandas`` (Arrow batches); everything else stays in
the JVM.  Only the jobs that need the bytes select ``content``, and no job
shuffles it.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import tarfile
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The executor-side functions below travel with the job, so executors need
# no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_MAGIC = "HART-1"
HEADER_LINES = 5


def header_ok(content: str | F.Column = "content") -> F.Column:
    """At least five LF-terminated lines, the first exactly ``HART-1``.

    The fifth LF exists exactly when the text before it is shorter than the
    whole value; byte lengths are used, so binary bodies are safe.
    """
    c = F.col(content) if isinstance(content, str) else content
    text = c.cast("string")
    five = F.octet_length(F.substring_index(text, "\n", HEADER_LINES)) < F.octet_length(text)
    return five & (F.substring_index(text, "\n", 1) == HEADER_MAGIC)


def artifact_inventory(artifacts: DataFrame) -> DataFrame:
    """One row per path with size, header check and copies of its file name."""
    meta = artifacts.select("path", "file_name", "length", "modified_at", header_ok().alias("header_ok"))
    copies = artifacts.groupBy("file_name").agg(F.count("*").alias("copies"))
    return meta.join(copies, "file_name").select("path", "file_name", "length", "modified_at", "header_ok", "copies")


def blake2b_hex(data: bytes) -> str:
    return hashlib.blake2b(data, digest_size=32).hexdigest()


def _checksum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sums = [None if b is None else blake2b_hex(bytes(b)) for b in pdf["content"]]
        yield pdf.drop(columns=["content"]).assign(checksum=sums)


def with_checksums(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the BLAKE2b-256 hex digest of ``content``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields)
    return df.select(*keep, "content").mapInPandas(_checksum_batches, f"{schema}, checksum string")


def artifact_checksums(artifacts: DataFrame) -> DataFrame:
    """BLAKE2b-256 of every stored file, header included, no key."""
    return with_checksums(artifacts, ["path", "file_name", "length"])


def read_members(content: bytes, names: tuple[str, ...]) -> dict[str, str]:
    """Texts of an artifact's members of the given names, at any depth; the first of a name counts.

    Raises ``ValueError`` when the bytes are not five header lines and a
    complete xz tar.  The whole archive is read, so a truncated file fails
    even when the members come first.
    """
    pos = 0
    for _ in range(HEADER_LINES):
        nl = content.find(b"\n", pos)
        if nl < 0:
            raise ValueError("short header")
        pos = nl + 1
    if not content.startswith(HEADER_MAGIC.encode() + b"\n"):
        raise ValueError("bad magic")
    found: dict[str, str] = {}
    try:
        with lzma.open(io.BytesIO(content[pos:])) as xz:
            with tarfile.open(fileobj=xz, mode="r|") as tar:
                for member in tar:
                    name = member.name.rsplit("/", 1)[-1]
                    if member.isfile() and name in names and name not in found:
                        found[name] = tar.extractfile(member).read().decode("utf-8", "replace")
            # Read on to the end-of-stream marker: a cut after the tar's
            # last block is still a truncated file.
            while xz.read(1 << 20):
                pass
    except (tarfile.TarError, lzma.LZMAError, EOFError, OSError) as exc:
        raise ValueError(f"unreadable archive: {exc}") from exc
    return found


def read_tdeps(content: bytes) -> list[str]:
    """Idents listed in member ``TDEPS`` of an artifact; none without that member."""
    lines = (line.strip() for line in read_members(content, ("TDEPS",)).get("TDEPS", "").split("\n"))
    return [line for line in lines if line]


def _name_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                found = read_members(bytes(content) if content is not None else b"", ("IDENT", "TARGET"))
            except ValueError:
                found = {}
            ident, target = (found.get(n, "").strip() for n in ("IDENT", "TARGET"))
            parts = ident.split("/")
            named = len(found) == 2 and len(parts) == 4 and all(parts)
            rows.append((path, ident, target) if named else (path, None, None))
        yield pd.DataFrame(rows, columns=["path", "ident", "target"], dtype="object")


def artifact_names(artifacts: DataFrame) -> DataFrame:
    """(path, ident, target) as each archive itself states them; both null for an unreadable one."""
    return artifacts.select("path", "content").mapInPandas(_name_batches, "path string, ident string, target string")


DEP_SCHEMA = "path string, file_name string, position int, dep_ident string, error string"


def _dependency_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, name, content in zip(pdf["path"], pdf["file_name"], pdf["content"]):
            try:
                deps = read_tdeps(bytes(content) if content is not None else b"")
            except ValueError as exc:
                rows.append((path, name, None, None, str(exc)))
                continue
            rows.extend((path, name, i, d, None) for i, d in enumerate(deps, start=1))
        yield pd.DataFrame(rows, columns=["path", "file_name", "position", "dep_ident", "error"]).astype(
            {"position": "Int32"}
        )


def scan_artifact_dependencies(artifacts: DataFrame) -> DataFrame:
    """Dependency rows and reject rows (``error`` set) of every artifact."""
    return artifacts.select("path", "file_name", "content").mapInPandas(_dependency_batches, DEP_SCHEMA)


def artifact_dependencies(artifacts: DataFrame) -> DataFrame:
    """One row per non-empty ``TDEPS`` line per path, with its position from 1."""
    return scan_artifact_dependencies(artifacts).where(F.col("error").isNull()).drop("error")


def artifact_rejects(artifacts: DataFrame) -> DataFrame:
    """Unreadable or truncated artifacts, with their path and the reason."""
    return scan_artifact_dependencies(artifacts).where(F.col("error").isNotNull()).select(
        "path", "file_name", "error"
    )
