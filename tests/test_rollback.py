import datetime as dt

from depotlens.operators.catalog import channel_memberships, current_package_catalog
from depotlens.operators.changes import apply_actions
from depotlens.plans.rollback import channel_rollback_plan
from depotlens.tables import read_table
from depotlens.testing import spark_rows
from tests.rows import BASE_TIME, collect, detail, frame, registries


def test_joined_left_and_new_releases(spark):
    rows = [
        detail(1, "o/stays/1/1", "m"), detail(2, "o/stays/1/1", "m", fetched=50),
        detail(3, "o/joined/1/1", "m", channels=["unstable"]), detail(4, "o/joined/1/1", "m", fetched=50),
        detail(5, "o/left/1/1", "m"), detail(6, "o/left/1/1", "m", channels=None, fetched=50),
        detail(7, "o/new/1/1", "m", fetched=50), detail(7, "o/new/1/1", "m", fetched=50),
        detail(8, "o/exact/1/1", "m", channels=["Stable", " stable"]), detail(9, "o/upstream/1/1", fetched=50),
    ]
    raw, regs = frame(spark, "pkg_details", rows), registries(spark, ["m"])
    plan = channel_rollback_plan(raw, regs, as_of=BASE_TIME + dt.timedelta(hours=10))
    assert collect(plan, "phase", "action", "ident") == [(1, "demote", "o/joined/1/1"), (1, "demote", "o/new/1/1"), (2, "promote", "o/left/1/1")]
    assert channel_rollback_plan(raw, regs, as_of=BASE_TIME + dt.timedelta(hours=50)).count() == 0
    assert channel_rollback_plan(raw.limit(0), regs).count() == 0


def test_applying_the_plan_restores_the_members_of_then(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    raw, regs = read_table(spark, root, "pkg_details"), read_table(spark, root, "registries")
    as_of = raw.selectExpr("max(fetched_at) - interval 45 days").first()[0]

    def members(details):
        catalog = current_package_catalog(details).join(regs.where("role = 'mirror'"), "registry", "left_semi")
        return catalog.select("registry", "ident", "target", "channels")

    plan = channel_rollback_plan(raw, regs, as_of=as_of)
    restored = apply_actions(members(raw), plan)
    stable = "channel = 'stable'"
    assert plan.count() > 0
    then = members(raw.where(raw.fetched_at <= as_of))
    assert spark_rows(channel_memberships(restored).where(stable)) == spark_rows(channel_memberships(then).where(stable))
