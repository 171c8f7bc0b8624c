"""Explicit schemas of the raw tables; no table is ever read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

IDENT_STRUCT = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("release", T.StringType()),
    ]
)
IDENT_LIST = T.ArrayType(IDENT_STRUCT)
STRINGS = T.ArrayType(T.StringType())


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()

TABLES: dict[str, T.StructType] = {
    "registries": _s(
        ("registry", S), ("role", S), ("upstream", S), ("host", S), ("page_size", I),
        ("max_upload_mib", I), ("enabled_targets", STRINGS), ("native_origins", STRINGS),
    ),
    "role_grants": _s(("role", S), ("action", S), ("allowed", B)),
    "origins": _s(
        ("origin_id", L), ("registry", S), ("origin", S), ("default_visibility", S),
        ("owner_account", S), ("created_at", TS),
    ),
    "pkg_details": _s(
        ("detail_id", L), ("registry", S), ("fetched_at", TS), ("origin", S), ("name", S),
        ("version", S), ("release", S), ("target", S), ("package_type", S), ("visibility", S),
        ("channels", STRINGS), ("tdeps", IDENT_LIST), ("build_tdeps", IDENT_LIST),
        ("size_bytes", L), ("corrupt_record", S),
    ),
    "listing_pages": _s(
        ("page_id", L), ("fetch_id", L), ("registry", S), ("origin", S), ("channel", S),
        ("range_start", L), ("range_end", L), ("total_count", L), ("fetched_at", TS),
        ("data", IDENT_LIST),
    ),
    "seed_lines": _s(("line_id", L), ("file_name", S), ("line_no", I), ("line", S)),
    "plan_files": _s(("plan_id", L), ("repo", S), ("path", S), ("plan_file", S), ("content", S)),
    "origin_keys": _s(
        ("key_id", L), ("registry", S), ("origin", S), ("kind", S), ("revision", S),
        ("file_name", S), ("location", S),
    ),
    "origin_members": _s(
        ("member_id", L), ("registry", S), ("origin", S), ("account", S), ("role", S),
        ("joined_at", TS),
    ),
    "upload_requests": _s(
        ("upload_id", L), ("registry", S), ("account", S), ("origin", S), ("name", S),
        ("version", S), ("release", S), ("target", S), ("package_type", S), ("size_bytes", L),
        ("requested_at", TS), ("file_name", S),
    ),
    "artifacts": _s(
        ("artifact_id", L), ("path", S), ("file_name", S), ("length", L), ("modified_at", TS),
        ("content", T.BinaryType()),
    ),
    "saved_responses": _s(
        ("response_id", L), ("crawl_id", L), ("registry", S), ("path", S), ("status", I),
        ("fetched_at", TS), ("body", S),
    ),
}
