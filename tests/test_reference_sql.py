"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from depotlens import jobs, testing
from depotlens.reference import reference_sql

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    actual = testing.spark_rows(getattr(jobs, name)(spark, root))
    expected = testing.duckdb_rows(root, reference_sql()[name])
    assert actual == expected, testing.diff(expected, actual)
