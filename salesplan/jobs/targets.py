"""Jobs for seller rosters, company splits, tiers and attainment reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.functions.periods import month_window
from salesplan.jobs.inputs import JobInputs
from salesplan.jobs.plan_tables import clear_plans, store_plans
from salesplan.plans import companies, forecasts, groups, reports, sellers
from salesplan.plans.common import in_days, plans_effective_on
from salesplan.streaming.store import replace_table


# ---- seller rosters -------------------------------------------------------------------------

def _pm_revenue(j: JobInputs) -> DataFrame:
    start, end = month_window(j.run.as_of, 1)
    base = j.base(start, end)
    return sellers.counted_revenue(sellers.seller_revenue(base, start, end), j.t.sellers)


def _store_roster(j: JobInputs, roster: DataFrame, selected: DataFrame, out_dir: str | None,
                  rebuilt: bool = True) -> DataFrame:
    """With ``out_dir``, replace the selected plans' stored rosters; a rebuilt one voids their seller targets."""
    if not out_dir:
        return roster
    stored = store_plans(roster, selected, f"{out_dir}/plan_sellers", j.t.plan_sellers)
    if rebuilt:
        for name in ("seller_groups", "seller_days"):
            clear_plans(j.spark, selected, f"{out_dir}/{name}")
    return stored.join(selected, "plan_id", "left_semi")


def recalculate_seller_shares(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Selected plans' rosters with last month's revenue and share of the roster total."""
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.plan_month)
    roster = sellers.recalculate_seller_shares(j.t.plan_sellers.join(selected, "plan_id", "left_semi"), _pm_revenue(j))
    return _store_roster(j, roster, selected, out_dir, rebuilt=False)


def sellers_by_manager(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Selected plans' rosters after rebuilding a manager's team; with ``out_dir`` their seller targets are cleared."""
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.plan_month)
    roster = sellers.sellers_by_manager(j.t.plan_sellers, selected, j.t.sellers, _pm_revenue(j), j.run.manager_id)
    return _store_roster(j, roster, selected, out_dir)


def sellers_by_user_group(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Selected plans' rosters rebuilt from a user group's sellers; with ``out_dir`` their seller targets are cleared."""
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.plan_month)
    roster = sellers.sellers_by_user_group(j.t.plan_sellers, selected, j.t.sellers, j.t.users, _pm_revenue(j),
                                           j.run.user_group_id, j.run.calling_user_id, j.rules.excluded_sellers)
    return _store_roster(j, roster, selected, out_dir)


def seller_group_targets(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Each plan group's target split over the plan's roster sellers by share; with ``out_dir`` stored anew."""
    j = JobInputs(spark, tables_dir, run)
    rows = sellers.seller_group_targets(j.t.plan_sellers, j.t.plan_groups)
    return store_plans(rows, j.t.plans.select("plan_id"), f"{out_dir}/seller_groups") if out_dir else rows


def seller_daily_targets(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Each daily group target split over the roster sellers, on this year's working day; with ``out_dir`` stored anew."""
    j = JobInputs(spark, tables_dir, run)
    start, end = month_window(j.run.as_of, 12)
    daily = groups.group_daily_targets(j.base(start, end), j.mapping(), start, end, j.rules.daily_growth_pct)
    rows = sellers.seller_daily_targets(j.t.plan_sellers, daily, j.run.as_of.year)
    return store_plans(rows, j.t.plans.select("plan_id"), f"{out_dir}/seller_days") if out_dir else rows


def seller_group_actuals(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Net revenue per roster seller and plan group in each plan's own effective month."""
    j = JobInputs(spark, tables_dir, run)
    return sellers.seller_group_actuals(j.plans_base(0), j.mapping(), j.t.plans, j.t.plan_sellers, j.t.plan_groups)


# ---- company split --------------------------------------------------------------------------

def _company_inputs(j: JobInputs):
    selected = plans_effective_on(j.t.plans, j.run.plan_month)
    elements = companies.company_elements(j.t.plans, selected)
    mapping = j.mapping(j.plan_groups_of(selected))
    return selected, elements, mapping


def company_baselines(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Net revenue in plan groups per listed company over the caller's range."""
    j = JobInputs(spark, tables_dir, run)
    _, elements, mapping = _company_inputs(j)
    start, end = j.run.company_start, j.run.company_end
    return companies.company_baselines(elements, j.base(start, end), mapping, start, end).drop("growth_pct")


def company_targets(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Each listed company's weight in the plan's baselines, growth and grown target."""
    j = JobInputs(spark, tables_dir, run)
    _, elements, mapping = _company_inputs(j)
    start, end = j.run.company_start, j.run.company_end
    baselines = companies.company_baselines(elements, j.base(start, end), mapping, start, end)
    return companies.company_targets(baselines, start, end, j.rules.default_growth_pct)


def company_seller_daily_sales(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Net revenue by plan, listed company, plan group, day and seller over the caller's range."""
    j = JobInputs(spark, tables_dir, run)
    _, elements, mapping = _company_inputs(j)
    start, end = j.run.company_start, j.run.company_end
    return companies.company_seller_daily_sales(elements, j.base(start, end), mapping, start, end)


def company_seller_leaf_sales(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """The company-seller daily revenue split further by the product's own group."""
    j = JobInputs(spark, tables_dir, run)
    _, elements, mapping = _company_inputs(j)
    start, end = j.run.company_start, j.run.company_end
    return companies.company_seller_daily_sales(elements, j.base(start, end), mapping, start, end, by_leaf=True)


def company_daily_targets(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per plan, listed company, plan group and day of last year's month: revenue, weights, target."""
    j = JobInputs(spark, tables_dir, run)
    _, elements, mapping = _company_inputs(j)
    start, end = month_window(j.run.as_of, 12)
    return companies.company_daily_targets(elements, j.base(start, end), mapping, j.t.plan_groups, start, end,
                                           j.rules.daily_growth_pct)


def company_target_pace(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per plan, company and day of the month: target on the days the company is open, actual revenue, running totals."""
    j = JobInputs(spark, tables_dir, run)
    _, elements, mapping = _company_inputs(j)
    past, month = month_window(j.run.as_of, 12), month_window(j.run.as_of, 0)
    base = j.shared_base(past, month)
    daily = companies.company_daily_targets(elements, base, mapping, j.t.plan_groups, *past, j.rules.daily_growth_pct)
    return companies.company_target_pace(daily, elements, base, mapping, *month, j.run.holidays)


def company_daily_leaf_sales(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Each company daily target row's revenue split by the product's own group."""
    j = JobInputs(spark, tables_dir, run)
    _, elements, mapping = _company_inputs(j)
    start, end = month_window(j.run.as_of, 12)
    return companies.company_daily_leaf_sales(elements, j.base(start, end), mapping, start, end)


def company_leaf_seller_sales(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Seller revenue under each company day leaf row where the leaf is itself the plan group."""
    j = JobInputs(spark, tables_dir, run)
    _, elements, mapping = _company_inputs(j)
    start, end = month_window(j.run.as_of, 12)
    return companies.company_leaf_seller_sales(elements, j.shared_base((start, end)), mapping, start, end)


# ---- tiers and attainment -------------------------------------------------------------------

def plan_tiers(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Active plans effective in the tier range that have groups, numbered as tiers 1..n."""
    j = JobInputs(spark, tables_dir, run)
    return reports.plan_tiers(j.t.plans, j.t.plan_groups, j.run.tier_start, j.run.tier_end)


def tier_group_lookup(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """For every product group and tier, the plan group it counts under in that tier's plan."""
    j = JobInputs(spark, tables_dir, run)
    tiers = reports.plan_tiers(j.t.plans, j.t.plan_groups, j.run.tier_start, j.run.tier_end)
    return reports.tier_group_lookup(tiers, j.mapping(j.plan_groups_of(tiers)), j.t.product_groups)


def _attainment(j: JobInputs) -> DataFrame:
    r = j.run
    tiers = reports.plan_tiers(j.t.plans, j.t.plan_groups, r.tier_start, r.tier_end)
    return reports.tier_attainment(j.base(r.tier_start, r.tier_end), j.mapping(j.plan_groups_of(tiers)), tiers,
                                   j.t.plan_groups, j.companies(), r.tier_start, r.tier_end)


def tier_attainment(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per company and tier: actual revenue, the tier plan's summed target, and the gap."""
    return _attainment(JobInputs(spark, tables_dir, run))


def current_tier_by_company(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """For each company, the first tier not yet met, with its target and the actual revenue."""
    j = JobInputs(spark, tables_dir, run)
    return reports.current_tier(_attainment(j), j.companies())


def product_group_share(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Each product group's share of last year's same-month gross sales, with zero rows."""
    j = JobInputs(spark, tables_dir, run)
    start, end = month_window(j.run.as_of, 12)
    label = start.strftime("%m/%Y")
    return reports.product_group_share(j.t.invoices, j.t.invoice_items, j.t.products, j.t.product_groups,
                                       start, end, label, j.rules)


def group_target_attainment(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per plan group of the review month's plans: target, actual revenue and gap."""
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.review_month)
    start, end = month_window(j.run.review_month, 0)
    return reports.group_target_attainment(j.base(start, end), j.mapping(j.plan_groups_of(selected)),
                                           j.t.plan_groups, selected, start, end)


def group_yoy_growth(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per plan group of the current plans: revenue last year and this year in the plan month, and growth."""
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.plan_month)
    cy_start, cy_end = month_window(j.run.plan_month, 0)
    py_start, py_end = month_window(j.run.plan_month, 12)
    base = j.shared_base((py_start, py_end), (cy_start, cy_end))
    return reports.group_yoy_growth(in_days(base, py_start, py_end), in_days(base, cy_start, cy_end),
                                    j.mapping(j.plan_groups_of(selected)), j.t.plan_groups, selected)


def seller_target_attainment(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per roster seller of the review month's plans: allocated target, actual revenue and attainment."""
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.review_month)
    start, end = month_window(j.run.review_month, 0)
    roster = j.t.plan_sellers.join(selected, "plan_id", "left_semi")
    targets = sellers.seller_group_targets(roster, j.plan_groups_of(selected))
    return reports.seller_target_attainment(j.base(start, end), j.mapping(j.plan_groups_of(selected)), roster,
                                            targets, selected, start, end)


def plan_ids_of(df: DataFrame) -> DataFrame:
    return df.select(F.col("plan_id")).distinct()


def company_target_attainment(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per listed company of the review month's plans: target, actual revenue in the plan month, gap, attainment.

    The company targets are split as the planning run splits them before the
    month starts: from each company's revenue in the plan's groups over the
    month before the plan month, grown by the element's growth.  Actuals are
    the company's net revenue in the plan's groups during the plan month.
    One base aggregate covers both months.
    """
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.review_month)
    elements = companies.company_elements(j.t.plans, selected)
    mapping = j.mapping(j.plan_groups_of(selected))
    split_start, split_end = month_window(j.run.review_month, 1)
    start, end = month_window(j.run.review_month, 0)
    base = j.shared_base((split_start, split_end), (start, end))
    baselines = companies.company_baselines(elements, base, mapping, split_start, split_end)
    company_targets = companies.company_targets(baselines, split_start, split_end, j.rules.default_growth_pct)
    return reports.company_target_attainment(company_targets, base, mapping, start, end)


def seller_daily_attainment(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per roster seller of the current plans and target day: daily target, actual revenue that day, attainment.

    Daily targets are those of ``seller_daily_targets`` for the plans of the
    plan month (last year's days rolled onto this year's working days);
    actuals are the seller's net revenue on each day in the plan's groups.
    A weekend at the end of the month rolls up to two days into the next
    month, so the actuals cover those days too.
    """
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.plan_month)
    mapping = j.mapping(j.plan_groups_of(selected))
    py_start, py_end = month_window(j.run.as_of, 12)
    start, end = month_window(j.run.as_of, 0)
    end = end + timedelta(days=2)
    base = j.shared_base((py_start, py_end), (start, end))
    daily = groups.group_daily_targets(in_days(base, py_start, py_end), mapping, py_start, py_end,
                                       j.rules.daily_growth_pct)
    roster = j.t.plan_sellers.join(selected, "plan_id", "left_semi")
    seller_days = sellers.seller_daily_targets(roster, daily, j.run.as_of.year)
    return reports.seller_daily_attainment(seller_days, in_days(base, start, end), mapping)


def plan_coverage(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per dated plan: last year's same-month revenue, the part its groups cover and the part none does."""
    j = JobInputs(spark, tables_dir, run)
    return reports.plan_coverage(j.plans_base(12), j.mapping(), j.t.plans)


def plan_uncovered_leaves(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per dated plan: product groups that sold in its source month but count under none of its groups."""
    j = JobInputs(spark, tables_dir, run)
    return reports.plan_uncovered_leaves(j.plans_base(12), j.mapping(), j.t.plans)


def group_monthly_history(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per listed group of the plan month's plans: net revenue in each of the twelve months before it."""
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.plan_month)
    first = month_window(j.run.plan_month, 12)[0]
    last = month_window(j.run.plan_month, 1)[1]
    return reports.group_monthly_history(j.base(first, last), j.mapping(j.plan_groups_of(selected)),
                                         j.t.plan_groups, selected, 12, j.run.plan_month)


def forecast_group_revenue(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Per listed group of the year's plans: revenue forecast for the plan's month, beside last year's plus 10 % and the actual.

    With ``out_dir`` the forecasts are written there for planning.
    """
    j = JobInputs(spark, tables_dir, run)
    year = j.run.as_of.year
    plans = j.t.plans.filter(F.year("effective_date") == year)
    listed = j.plan_groups_of(plans)
    rows = forecasts.forecast_group_revenue(j.base(date(year - 1, 1, 1), date(year, 12, 31)), j.mapping(listed), listed,
                                            plans, j.rules.default_growth_pct)
    if not out_dir:
        return rows
    replace_table(spark, rows, f"{out_dir}/group_forecasts")
    return spark.read.parquet(f"{out_dir}/group_forecasts")
