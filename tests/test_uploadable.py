"""Upload availability from the plan's uploads equals the check against every upstream row."""

import pytest
from pyspark.sql import functions as F

from depotlens import jobs, testing
from depotlens.operators import changes
from depotlens.operators.reconcile import mirror_pairs
from depotlens.plans import sync
from depotlens.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_uploadable_rows_give_the_same_snapshot(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    catalog = jobs._catalog(spark, root, [*jobs.PICK, "tdeps"])
    registries = read_table(spark, root, "registries")
    actions = sync.mirror_sync_plan(catalog, registries, on_foreign="demote").actions
    pairs = mirror_pairs(registries)
    mirrors = catalog.join(pairs.select("registry"), "registry", "left_semi").select("registry", "ident", "target", "channels")
    every_upstream_row = (
        catalog.select(F.col("registry").alias("upstream"), "ident", "target").join(pairs, "upstream")
        .select("registry", "ident", "target")
    )
    narrow = sync.uploadable_rows(actions, catalog, registries)
    uploads = actions.where("action = 'upload'").select("registry", "ident", "target")
    assert testing.spark_rows(narrow) == testing.spark_rows(every_upstream_row.join(uploads.distinct(), ["registry", "ident", "target"], "left_semi"))
    whole = testing.spark_rows(changes.apply_actions(mirrors, actions, every_upstream_row))
    assert testing.spark_rows(changes.apply_actions(mirrors, actions, narrow)) == whole
