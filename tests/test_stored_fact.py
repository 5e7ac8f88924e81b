"""Reports read from the stored, month-partitioned sales fact equal the same reports from the raw tables."""

import tempfile
from dataclasses import replace

import pytest

from salesplan.config import PlanningRun
from salesplan.jobs import facts, planning, targets
from tests.helpers import assert_same_rows, spark_rows, tables_dir

# Reports that read sales lines over a date range, the whole span, or several periods.
JOBS = [
    facts.daily_leaf_sales, facts.monthly_company_revenue, facts.top_sellers_by_month, facts.top_products,
    facts.late_invoice_changes, planning.group_baselines, planning.group_daily_targets,
    planning.group_subtree_revenue, targets.current_tier_by_company, targets.company_daily_targets,
    targets.seller_daily_targets, targets.plan_coverage, targets.group_yoy_growth,
    targets.seller_daily_attainment, targets.company_target_attainment, planning.configure_targets,
]


@pytest.fixture(scope="module")
def stored_run(spark):
    folder = tables_dir("odd")
    out = tempfile.mkdtemp(prefix="stored-fact-")
    facts.load_sales_fact(spark, folder, out_dir=out)
    return folder, replace(PlanningRun(), fact_path=f"{out}/sales_fact")


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_report_from_stored_fact_equals_raw(spark, stored_run, job):
    folder, run = stored_run
    assert_same_rows(spark_rows(job(spark, folder, run)), spark_rows(job(spark, folder)))


def test_month_range_prunes_billing_months(spark, stored_run, capsys):
    from datetime import date

    from salesplan.sources.fact import read_fact
    _, run = stored_run
    read_fact(spark, run.fact_path, date(2024, 6, 1), date(2024, 6, 30)).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(billing_month" in plan and "(billing_month#" in plan
