"""Builders of small raw-table rows for tests."""

from __future__ import annotations

import datetime as dt

from depotlens.schema import TABLES

BASE_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ident(text: str) -> dict:
    o, n, v, r = text.split("/")
    return {"origin": o, "name": n, "version": v, "release": r}


def detail(
    detail_id: int,
    text: str | None,
    registry: str = "public",
    target: str | None = "x86_64-linux",
    channels=("unstable", "stable"),
    tdeps=(),
    build_tdeps=(),
    package_type: str | None = "Standard",
    visibility: str | None = None,
    size_bytes: int | None = 100,
    fetched: int = 0,
    corrupt: str | None = None,
) -> dict:
    parts = ident(text) if text else {"origin": None, "name": None, "version": None, "release": None}
    return {
        "detail_id": detail_id, "registry": registry, "fetched_at": BASE_TIME + dt.timedelta(hours=fetched),
        **parts, "target": target, "package_type": package_type, "visibility": visibility,
        "channels": None if channels is None else list(channels),
        "tdeps": [ident(t) for t in tdeps], "build_tdeps": [ident(t) for t in build_tdeps],
        "size_bytes": size_bytes, "corrupt_record": corrupt,
    }


def frame(spark, table: str, rows: list[dict]):
    schema = TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def registries(spark, mirrors=("mirror",), upstream="public"):
    targets = ["x86_64-linux", "x86_64-windows", "aarch64-linux", "x86_64-linux-kernel2"]
    rows = [{"registry": upstream, "role": "upstream", "upstream": None, "host": "up", "page_size": 50,
             "max_upload_mib": 1, "enabled_targets": targets, "native_origins": ["core"]}]
    rows += [{"registry": m, "role": "mirror", "upstream": upstream, "host": m, "page_size": 50,
              "max_upload_mib": 1, "enabled_targets": targets[:2], "native_origins": []} for m in mirrors]
    return frame(spark, "registries", rows)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
