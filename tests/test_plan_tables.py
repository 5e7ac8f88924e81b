"""Planning jobs that store their plans' rows: other plans stay, reruns change nothing, refusals are reported."""

from dataclasses import replace

import pytest

from salesplan.config import PlanningRun
from salesplan.jobs import planning, targets
from tests.helpers import tables_dir

RUN = PlanningRun()


def read(spark, path, *columns):
    df = spark.read.parquet(path)
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=str)


def test_copy_replaces_only_the_destination(spark, scratch):
    folder, columns = tables_dir("sf0.001"), ("plan_id", "group_id", "baseline", "target")
    before = read(spark, f"{folder}/plan_groups.parquet", *columns)
    source = {g for p, g, *_ in before if p == RUN.source_plan_id}
    for _ in range(2):
        planning.copy_plan_targets(spark, folder, RUN, out_dir=scratch)
        after = read(spark, f"{scratch}/plan_groups", *columns)
        copied = [r for r in after if r[0] == RUN.dest_plan_id]
        assert {r[1] for r in copied} == source and len(copied) == len(source)
        assert [r for r in after if r[0] != RUN.dest_plan_id] == [r for r in before if r[0] != RUN.dest_plan_id]
        assert {r[0] for r in read(spark, f"{scratch}/group_days", "plan_id")} == {RUN.dest_plan_id}
        assert read(spark, f"{scratch}/status") == [("plan_groups", RUN.dest_plan_id, len(copied), False)]
    for missing in (-5, RUN.dest_plan_id):
        planning.copy_plan_targets(spark, folder, replace(RUN, source_plan_id=missing), out_dir=scratch)
        assert read(spark, f"{scratch}/plan_groups", *columns) == after
        assert read(spark, f"{scratch}/status") == [("plan_groups", RUN.dest_plan_id, len(copied), True)]


def test_recalculated_plans_are_stored(spark, scratch):
    folder = tables_dir("sf0.001")
    want = sorted(map(tuple, planning.recalculate_plan_targets(spark, folder).collect()), key=str)
    planning.recalculate_plan_targets(spark, folder, out_dir=scratch)
    assert read(spark, f"{scratch}/plan_groups") == want
    assert all(refused == (rows == 0) for _, _, rows, refused in read(spark, f"{scratch}/status"))


@pytest.mark.parametrize("rebuild", [targets.sellers_by_manager, targets.sellers_by_user_group])
def test_rebuilt_roster_clears_its_plans_seller_targets(spark, scratch, rebuild):
    folder = tables_dir("sf0.001")
    targets.seller_group_targets(spark, folder, out_dir=scratch)
    before = read(spark, f"{scratch}/seller_groups")
    selected = {r["plan_id"] for r in spark.read.parquet(f"{folder}/plans.parquet")
                .filter(f"effective_date = date'{RUN.plan_month}'").collect()}
    plan = spark.read.parquet(f"{scratch}/seller_groups").columns.index("plan_id")
    assert selected & {r[plan] for r in before}
    rebuild(spark, folder, out_dir=scratch)
    assert read(spark, f"{scratch}/seller_groups") == [r for r in before if r[plan] not in selected]
    others = read(spark, f"{folder}/plan_sellers.parquet", "plan_id", "seller_id")
    assert [r for r in read(spark, f"{scratch}/plan_sellers", "plan_id", "seller_id") if r[0] not in selected] == \
        [r for r in others if r[0] not in selected]
