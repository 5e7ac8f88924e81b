"""Planning jobs: hierarchy mapping, plan-group baselines and targets, daily targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.functions.periods import month_bounds_cols, month_window
from salesplan.jobs.inputs import JobInputs
from salesplan.jobs.plan_tables import store_plans, store_status, stored_table
from salesplan.operators import hierarchy
from salesplan.plans import groups
from salesplan.plans.common import plans_effective_on


def group_ancestors(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Each product group with itself and its ancestors up to five levels up."""
    return JobInputs(spark, tables_dir, run).ancestors()


def nearest_plan_group(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per plan, each product group mapped to the nearest group at or above it that the plan lists."""
    return JobInputs(spark, tables_dir, run).mapping()


def related_plan_groups(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Pairs of groups listed in one plan where one is an ancestor of the other."""
    j = JobInputs(spark, tables_dir, run)
    return hierarchy.related_plan_groups(j.ancestors(), j.t.plan_groups)


def group_hierarchy_paths(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Root, depth and full path of every product group, without a depth limit."""
    return hierarchy.group_hierarchy_paths(JobInputs(spark, tables_dir, run).t.product_groups)


def group_subtree_revenue(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Net revenue of every group and all its descendants in the review month."""
    from salesplan.operators.analytics import group_subtree_revenue as subtree
    j = JobInputs(spark, tables_dir, run)
    start, end = month_window(j.run.review_month, 0)
    closure = hierarchy.subtree_closure(j.t.product_groups)
    return subtree(j.lines(start, end), closure, j.t.product_groups)


def month_windows(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """For each dated plan: its own month, the month before and the same month a year earlier."""
    plans = JobInputs(spark, tables_dir, run).t.plans.filter(F.col("effective_date").isNotNull())
    d = F.col("effective_date")
    own = month_bounds_cols(d, 0)
    pm = month_bounds_cols(d, 1)
    py = month_bounds_cols(d, 12)
    return plans.select("plan_id", own[0].alias("own_start"), own[1].alias("own_end"),
                        pm[0].alias("pm_start"), pm[1].alias("pm_end"),
                        py[0].alias("py_start"), py[1].alias("py_end"))


def group_baselines(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Last year's same-month net revenue per plan group of every plan, with the plan total."""
    j = JobInputs(spark, tables_dir, run)
    start, end = month_window(j.run.as_of, 12)
    return groups.group_baselines(j.base(start, end), j.mapping(), start, end)


def copy_plan_targets(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The destination plan's groups after copying the source plan's groups with last year's baselines.

    A copy of a plan onto itself, or of a plan without groups, is refused and
    yields no rows.  With ``out_dir`` the copy replaces the destination's rows
    of the plan groups stored there, its daily group targets are rebuilt, and
    ``status`` tells whether the copy was refused; then nothing else changes.
    """
    j = JobInputs(spark, tables_dir, run)
    r = j.run
    src = j.t.plan_groups.filter(F.col("plan_id") == F.lit(r.source_plan_id))
    if r.source_plan_id is None or r.source_plan_id == r.dest_plan_id:
        src = src.limit(0)
    start, end = month_window(r.as_of, 12)
    base = j.base(start, end)
    baselines = groups.group_baselines(base, j.mapping(src), start, end)
    copied = groups.copy_plan_groups(src, baselines, r.dest_plan_id, r.user_id, j.now(), j.rules.default_growth_pct)
    if not out_dir:
        return copied
    dest = spark.range(1).select(F.lit(r.dest_plan_id).cast("bigint").alias("plan_id"))
    path, refused = f"{out_dir}/plan_groups", src.isEmpty()
    if refused:
        stored = stored_table(spark, path)
        store_status(j.t.plan_groups if stored is None else stored, "plan_groups", dest, out_dir, refused)
        return copied
    stored = store_plans(copied, dest, path, j.t.plan_groups)
    own = stored.join(dest, "plan_id", "left_semi")
    daily = groups.group_daily_targets(base, j.mapping(own), start, end, j.rules.daily_growth_pct)
    store_plans(daily, dest, f"{out_dir}/group_days")
    store_status(stored, "plan_groups", dest, out_dir, refused)
    return own


def recalculate_plan_targets(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Every plan_groups row after refreshing the selected plans' baselines and targets.

    With ``out_dir`` the selected plans' rows are replaced in the plan groups
    stored there; ``status`` marks selected plans without groups as refused.
    """
    j = JobInputs(spark, tables_dir, run)
    selected = plans_effective_on(j.t.plans, j.run.plan_month)
    start, end = month_window(j.run.as_of, 12)
    baselines = groups.group_baselines(j.base(start, end), j.mapping(j.plan_groups_of(selected)), start, end)
    rows = groups.recalculate_plan_groups(j.t.plan_groups, baselines, selected, j.rules.default_growth_pct)
    if not out_dir:
        return rows
    stored = store_plans(rows.join(selected, "plan_id", "left_semi"), selected, f"{out_dir}/plan_groups", j.t.plan_groups)
    store_status(stored, "plan_groups", selected, out_dir)
    return stored


def _daily(j: JobInputs) -> DataFrame:
    start, end = month_window(j.run.as_of, 12)
    return groups.group_daily_targets(j.base(start, end), j.mapping(), start, end, j.rules.daily_growth_pct)


def group_daily_targets(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per plan group and day of last year's month: revenue, weight and a daily target grown by 10%."""
    return _daily(JobInputs(spark, tables_dir, run))


def plan_days(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """One header per plan and sales day with the lowest group and its monthly baseline."""
    j = JobInputs(spark, tables_dir, run)
    return groups.plan_days(_daily(j), j.t.plan_groups)


def plan_day_groups(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """The daily group targets keyed day first and numbered within each plan day."""
    return groups.plan_day_groups(_daily(JobInputs(spark, tables_dir, run)))


def plan_preconditions(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Every failed precondition of a planning run, per plan and check."""
    from salesplan.plans.pipeline import plan_preconditions as checks
    j = JobInputs(spark, tables_dir, run)
    return checks(j.t.plans, j.t.plan_groups, j.t.plan_sellers, j.run.as_of)


def configure_targets(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The whole planning run for the plans of the run's month; returns rows per output table and plan.

    With ``out_dir`` every next-state table is written into that (new) folder and
    counted there.  Without it this is a dry run: the tables are counted but not
    written, so Spark computes each once, and of its columns only those that
    decide how many rows there are.
    """
    from salesplan.plans.pipeline import RunOptions, configure_targets as run_all, write_run
    j = JobInputs(spark, tables_dir, run)
    tables = run_all(j.t, j.run, RunOptions())
    return write_run(tables, out_dir) if out_dir else tables["status"]
