"""Plans applied to saved snapshots rewrite what they touch and give what a full rewrite gives."""

import os

import pytest

from depotlens.operators.changes import apply_actions
from depotlens.plans.saved import SCHEMA, apply_plan, read_mirrors, save_mirrors
from depotlens.testing import spark_rows

ACTIONS = "registry string, phase int, action string, ident string, target string, channel string"


def test_a_plan_rewrites_only_the_buckets_that_it_names(spark, scratch):
    path, lin = f"{scratch}/mirrors", "x86_64-linux"
    rows = [("m1", f"core/p{i}/1/2024", lin, ["stable"]) for i in range(40)]
    first = spark.createDataFrame(rows, SCHEMA)
    save_mirrors(first, path, buckets=64)
    assert spark_rows(read_mirrors(spark, path)) == spark_rows(first)

    plan = spark.createDataFrame([
        ("m1", 1, "demote", "core/p1/1/2024", lin, "stable"), ("m1", 2, "upload", "core/p1/2/2024", lin, "unstable"),
        ("m1", 3, "promote", "core/p1/2/2024", lin, "stable"), ("m1", 3, "promote", "core/absent/1/2024", lin, "stable"),
    ], ACTIONS)
    expected = spark_rows(apply_actions(first, plan))
    for _ in range(2):  # a rerun gives the same version
        assert apply_plan(plan, path, 0) == 1
        assert spark_rows(read_mirrors(spark, path)) == expected
    assert sum(name.startswith("bucket=") for name in os.listdir(f"{path}/snapshots/batch_id=1")) <= 2
    assert spark_rows(read_mirrors(spark, path, 0)) == spark_rows(first)

    held = spark.createDataFrame([("m1", "core/p2/2/2024", lin)], "registry string, ident string, target string")
    more = spark.createDataFrame([("m1", 2, "upload", f"core/p{i}/2/2024", lin, "unstable") for i in (2, 3)], ACTIONS)
    assert apply_plan(more, path, 1, held) == 2
    assert spark_rows(read_mirrors(spark, path)) == spark_rows(apply_actions(read_mirrors(spark, path, 1), more, held))
    assert apply_plan(more.limit(0), path, 2) == 3
    assert read_mirrors(spark, path).count() == 42
    with pytest.raises(ValueError):
        apply_plan(more, path, 9)
