"""Properties that hold between reports, across partitionings, and in the physical plans."""

import contextlib
import io
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesplan.jobs import facts, masterdata, planning, targets
from tests.helpers import assert_same_rows, spark_rows, tables_dir


def _sum_by(df, keys, value="revenue"):
    return {tuple(r[k] for k in keys): r["_v"] for r in df.groupBy(*keys).agg(F.sum(value).alias("_v")).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_leaf_splits_add_up_to_their_rows(spark, scale):
    folder = tables_dir(scale)
    keys = ["plan_id", "company_id", "group_id", "day", "seller_id"]
    whole = _sum_by(targets.company_seller_daily_sales(spark, folder), keys)
    split = _sum_by(targets.company_seller_leaf_sales(spark, folder), keys)
    assert whole and whole == split
    keys = ["plan_id", "company_id", "group_id", "day"]
    whole = _sum_by(targets.company_daily_targets(spark, folder), keys)
    split = _sum_by(targets.company_daily_leaf_sales(spark, folder), keys)
    assert whole and whole == split


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_sale_counts_in_one_group_per_plan(spark, scale):
    mapping = planning.nearest_plan_group(spark, tables_dir(scale))
    assert mapping.count() > 0
    assert mapping.groupBy("plan_id", "leaf_id").count().filter(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_revenue_adds_up_to_group_baselines(spark, scale):
    folder = tables_dir(scale)
    daily = _sum_by(planning.group_daily_targets(spark, folder), ["plan_id", "group_id"])
    base = {(r["plan_id"], r["group_id"]): r["revenue"]
            for r in planning.group_baselines(spark, folder).collect() if r["revenue"] is not None}
    assert base and daily == base


@pytest.mark.parametrize("job", [planning.group_daily_targets, targets.current_tier_by_company,
                                 targets.seller_daily_targets, masterdata.partner_audit_trail,
                                 masterdata.partner_history, facts.top_sellers_by_month,
                                 masterdata.close_duplicate_sessions],
                         ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    folder = tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(job(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = spark_rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [facts.daily_leaf_sales, planning.group_baselines, planning.copy_plan_targets,
                                 targets.current_tier_by_company, targets.company_daily_targets,
                                 targets.seller_group_actuals, targets.plan_coverage,
                                 masterdata.partner_audit_trail, masterdata.close_duplicate_sessions],
                         ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_date_ranges_reach_the_invoice_scan(spark):
    df = planning.group_baselines(spark, tables_dir("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    blocks = [b for b in out.getvalue().split("\n\n") if "Scan parquet" in b and "invoices.parquet" in b]
    assert blocks
    for block in blocks:
        pushed = next(line for line in block.splitlines() if line.startswith("PushedFilters"))
        assert "GreaterThanOrEqual(billed_at" in pushed and "LessThan(billed_at" in pushed, pushed
        assert "EqualTo(einvoice_status,A)" in pushed and "EqualTo(op_code,3200)" in pushed, pushed


def test_sums_are_exact_decimals(spark):
    rows = facts.monthly_company_revenue(spark, tables_dir("sf0.01")).collect()
    assert rows and all(isinstance(r["net"], Decimal) for r in rows if r["net"] is not None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_tier_equals_a_tier_by_tier_walk(spark, scale):
    """Walk each company's tiers in order as a planner would: a met tier (gap <= 0) moves on, an unmet
    one stops there, and a tier with neither sales nor target ends the walk keeping the previous tier."""
    folder = tables_dir(scale)
    rows = {}
    for r in targets.tier_attainment(spark, folder).collect():
        rows.setdefault(r["company_id"], {})[r["tier"]] = (r["actual"], r["target"])
    companies = [r[0] for r in spark.read.parquet(f"{folder}/invoices.parquet").select("company_id").distinct()
                 .collect()]
    want = {}
    for company in companies:
        tiers = rows.get(company, {})
        result = (None, None, None)
        tier = 1
        while True:
            actual, target = tiers.get(tier, (Decimal(0), Decimal(0)))
            if actual == 0 and target == 0:
                break
            result = (tier, target, actual)
            if target - actual > 0:
                break
            tier += 1
        want[company] = result
    got = {r["company_id"]: (r["tier"], r["target"], r["actual"])
           for r in targets.current_tier_by_company(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_trail_equals_a_change_by_change_walk(spark, scale):
    """Walk the changed fields in feed order, keeping per partner the contents seen so far."""
    folder = tables_dir(scale)
    fields = sorted(masterdata.audit_field_changes(spark, folder).collect(),
                    key=lambda r: (r["change_seq"], r["field_pos"]))
    seen, want = {}, []
    for r in fields:
        contents = seen.setdefault(r["partner_id"], set())
        old = r["old_value"]
        if old is None or old not in contents:
            want.append((r["partner_id"], r["change_seq"], r["field"], old, "old"))
        if old is not None:
            contents.add(old)
        want.append((r["partner_id"], r["change_seq"], r["field"], r["new_value"], "new"))
        if r["new_value"] is not None:
            contents.add(r["new_value"])
    got = [(r["partner_id"], r["change_seq"], r["field"], r["content"], r["kind"])
           for r in masterdata.partner_audit_trail(spark, folder).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_weekday_roll_equals_plain_python_over_eight_years(spark):
    """Every day of 2020-2027 moved a year on: same day and month (29 February becomes the 28th in a
    common year), then Saturday to Monday (+2) and Sunday to Monday (+1)."""
    from datetime import timedelta

    from salesplan.functions.periods import roll_to_weekday

    days = [date(2020, 1, 1) + timedelta(days=i) for i in range((date(2028, 1, 1) - date(2020, 1, 1)).days)]

    def rolled(d):
        year = d.year + 1
        moved = date(year, 2, 28) if (d.month, d.day) == (2, 29) else date(year, d.month, d.day)
        return moved + timedelta(days={5: 2, 6: 1}.get(moved.weekday(), 0))

    df = spark.createDataFrame([(d, d.year + 1) for d in days], "d date, y int")
    got = {r["d"]: r["r"] for r in df.select("d", roll_to_weekday(F.col("d"), F.col("y")).alias("r")).collect()}
    assert got == {d: rolled(d) for d in days}
