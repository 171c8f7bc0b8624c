"""Jobs that need one registry or origin read only its rows before the catalog is saved."""

import pytest

from depotlens import jobs


@pytest.mark.parametrize("scope, value", [("registry", "public"), ("origin", "core")])
def test_the_filter_reaches_the_scan(spark, data_dir, scope, value):
    catalog = jobs._catalog(spark, f"{data_dir}/sf0.001", jobs.PICK, **{scope: value})
    plan = catalog._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo({scope},{value})" in plan
    assert {r[scope] for r in catalog.collect()} == {value}
