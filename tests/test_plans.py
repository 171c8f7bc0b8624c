"""Physical plans: no Cartesian products, Python only where bytes are read, filters at the scan."""

import pytest
from pyspark.sql import DataFrameWriter

from depotlens import jobs

PYTHON_ALLOWED = {
    "artifact_checksums", "artifact_dependencies", "artifact_catalog_verification",
}
CHECKED = [
    "current_package_catalog", "latest_releases", "latest_by_version", "foreign_packages", "mirror_missing_roots",
    "mirror_sync_plan", "mirror_footprint", "apply_actions", "mirror_lag", "cross_registry_conflicts", "listing_detail_drift",
    "dependency_edges", "dependency_inventory", "dependents_per_release", "approx_dependents",
    "missing_dependency_report", "resolve_seeds", "seed_coverage", "derive_seed_lists", "bundle_manifest",
    "refresh_plan", "upload_audit", "ingest_uploads", "permission_audit", "visibility_audit", "catalog_summary",
    "release_cadence", "storage_audit", *sorted(PYTHON_ALLOWED),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_shape(spark, data_dir, name, monkeypatch):
    """Covers the returned plan and those of all tables that the job writes."""
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **kw: (plans.append(plan_text(self._df)), write(self, *args, **kw)))
    text = "\n".join([plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")), *plans])
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    python = any(op in text for op in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"))
    assert python == (name in PYTHON_ALLOWED)


def test_scope_filters_reach_the_scan(spark, data_dir):
    text = plan_text(jobs.mirror_missing_roots(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(origin,core)" in text or "In(origin, [core])" in text


def test_channel_jobs_do_not_read_dependency_lists(spark, data_dir):
    df = jobs.latest_releases(spark, f"{data_dir}/sf0.001")
    scan_schemas = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "ReadSchema" in line]
    assert scan_schemas and all("tdeps" not in line for line in scan_schemas)
