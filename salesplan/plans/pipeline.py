"""The whole planning run and its preconditions.

``configure_targets`` runs the steps in the order a planner would: copy or
recalculate plan groups, rebuild daily targets, refresh or rebuild seller
rosters, allocate targets to sellers, and split by company.  All selected
plans go through each step together (``plan_id`` is a column), and every
revenue figure is a roll-up of one base aggregate computed once for the run
over the three periods it needs (last year's month, last month and the
company range) and checkpointed, so the sales facts are scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.functions.periods import month_window
from salesplan.operators.hierarchy import group_ancestors, nearest_plan_group
from salesplan.plans import companies, groups, sellers
from salesplan.plans.common import plans_effective_on, replace_plan_rows
from salesplan.sources.dims import bounded_broadcast
from salesplan.sources.fact import daily_leaf_sales, run_lines
from salesplan.sources.tables import Tables, schema_of
from salesplan.streaming.store import materialize


# Output tables of the run that are also planning inputs.
STORED_PLAN_TABLES = ("plan_groups", "plan_sellers")


@dataclass(frozen=True)
class RunOptions:
    """Which steps of the planning run to do (the planner's form)."""

    copy_groups: bool = True          # copy the source plan's groups (else see recalculate_groups)
    recalculate_groups: bool = False  # refresh baselines and targets of the plans' own groups
    recalculate_sellers: bool = True  # refresh roster revenue and shares
    by_manager: bool = False          # rebuild the manager's team (when not recalculating)
    by_user_group: bool = False       # rebuild from the user group (when not recalculating)
    allocate: bool = True             # split group and daily targets over the roster
    split_companies: bool = True      # company baselines, targets and daily revenue


def plan_preconditions(plans: DataFrame, plan_groups: DataFrame, plan_sellers: DataFrame, as_of: date) -> DataFrame:
    """One row per failed check, per plan, before anything is written.

    ``no_groups`` and ``no_companies`` are errors, ``no_sellers`` a notice;
    ``no_copy_source`` (plan NULL) fails when no plan with groups is effective
    in last month's month number, in any year.
    """
    ids = plans.select("plan_id")
    no_groups = (ids.join(plan_groups.select("plan_id").distinct(), "plan_id", "left_anti")
                 .select("plan_id", F.lit("no_groups").alias("check"), F.lit("error").alias("severity")))
    no_sellers = (ids.join(plan_sellers.select("plan_id").distinct(), "plan_id", "left_anti")
                  .select("plan_id", F.lit("no_sellers").alias("check"), F.lit("notice").alias("severity")))
    no_companies = (plans.filter(F.col("companies").isNull() | (F.size("companies") == 0))
                    .select("plan_id", F.lit("no_companies").alias("check"), F.lit("error").alias("severity")))
    pm_month = month_window(as_of, 1)[0].month
    sources = (plans.filter(F.month("effective_date") == F.lit(pm_month))
               .join(plan_groups.select("plan_id").distinct(), "plan_id", "left_semi")
               .agg(F.count(F.lit(1)).alias("_n")))
    no_source = sources.filter(F.col("_n") == 0).select(
        F.lit(None).cast("bigint").alias("plan_id"), F.lit("no_copy_source").alias("check"),
        F.lit("error").alias("severity"))
    return no_groups.unionByName(no_sellers).unionByName(no_companies).unionByName(no_source)


def _run_base(t: Tables, run: PlanningRun) -> DataFrame:
    py = month_window(run.as_of, 12)
    pm = month_window(run.as_of, 1)
    ranges = [py, pm, (run.company_start, run.company_end)]
    lo = min(r[0] for r in ranges)
    hi = max(r[1] for r in ranges)
    lines = run_lines(t, run, lo, hi)
    in_any = F.lit(False)
    for a, b in ranges:
        in_any = in_any | F.col("day").between(F.lit(a), F.lit(b))
    return materialize(daily_leaf_sales(lines.filter(in_any)))


def configure_targets(t: Tables, run: PlanningRun, options: RunOptions = RunOptions()) -> dict[str, DataFrame]:
    """Next state of every plan table for the plans effective in ``run.plan_month``.

    A copy is refused, and the plans keep their groups, when the source plan
    has no groups or last month has no plan to copy from; ``preconditions``
    then names the source plan (``empty_copy_source``) or the missing month,
    and ``status`` has ``refused`` set for the plans' groups.  A plan without
    groups or companies at the company step is left out of it (others still
    run); groups that this run copied count.  A rebuilt roster always comes
    with new seller targets, none if they aren't allocated.
    """
    r, rules = run, run.rules
    checks = plan_preconditions(t.plans, t.plan_groups, t.plan_sellers, r.as_of)
    selected = plans_effective_on(t.plans, r.plan_month)
    base = _run_base(t, r)
    py_start, py_end = month_window(r.as_of, 12)
    pm_start, pm_end = month_window(r.as_of, 1)
    ancestors = group_ancestors(t.product_groups, rules.max_hops)
    out: dict[str, DataFrame] = {"preconditions": checks}

    plan_groups, refused = t.plan_groups, False
    if options.copy_groups and r.source_plan_id is not None:
        src = t.plan_groups.filter(F.col("plan_id") == F.lit(r.source_plan_id))
        if src.isEmpty():
            refused = True
            checks = checks.unionByName(t.plans.sparkSession.range(1).select(
                F.lit(r.source_plan_id).cast("bigint").alias("plan_id"), F.lit("empty_copy_source").alias("check"),
                F.lit("error").alias("severity")))
        else:
            refused = not checks.filter(F.col("check") == "no_copy_source").isEmpty()
        out["preconditions"] = checks
    if options.copy_groups and r.source_plan_id is not None and not refused:
        targets = selected.filter(F.col("plan_id") != F.lit(r.source_plan_id))
        baselines = groups.group_baselines(base, nearest_plan_group(ancestors, src), py_start, py_end)
        copied = groups.copy_plan_groups(src, baselines, 0, r.user_id, F.localtimestamp(), rules.default_growth_pct)
        # The copied rows go to every selected plan: source groups x selected plans, both small.
        fresh = copied.drop("plan_id").crossJoin(bounded_broadcast(targets))
        plan_groups = replace_plan_rows(plan_groups, fresh.select(*groups.PLAN_GROUP_COLUMNS), targets)
    elif options.recalculate_groups and not refused:
        sel_groups = plan_groups.join(selected, "plan_id", "left_semi")
        baselines = groups.group_baselines(base, nearest_plan_group(ancestors, sel_groups), py_start, py_end)
        plan_groups = groups.recalculate_plan_groups(plan_groups, baselines, selected, rules.default_growth_pct)
    plan_groups = materialize(plan_groups)
    out["plan_groups"] = plan_groups

    sel_groups = plan_groups.join(selected, "plan_id", "left_semi")
    mapping = nearest_plan_group(ancestors, sel_groups)
    daily = groups.group_daily_targets(base, mapping, py_start, py_end, rules.daily_growth_pct)
    out["group_days"] = daily
    out["plan_days"] = groups.plan_days(daily, plan_groups)
    out["plan_day_groups"] = groups.plan_day_groups(daily)

    revenue = sellers.counted_revenue(sellers.seller_revenue(base, pm_start, pm_end), t.sellers)
    roster = t.plan_sellers
    if options.recalculate_sellers:
        fresh = sellers.recalculate_seller_shares(roster.join(selected, "plan_id", "left_semi"), revenue)
        roster = replace_plan_rows(roster, fresh, selected)
    else:
        if options.by_manager and r.manager_id is not None:
            roster = replace_plan_rows(roster, sellers.sellers_by_manager(roster, selected, t.sellers, revenue,
                                                                          r.manager_id), selected)
        if options.by_user_group and r.user_group_id is not None:
            roster = replace_plan_rows(roster, sellers.sellers_by_user_group(
                roster, selected, t.sellers, t.users, revenue, r.user_group_id, r.calling_user_id,
                rules.excluded_sellers), selected)
    roster = materialize(roster)
    out["plan_sellers"] = roster

    if options.allocate:
        sel_roster = roster.join(selected, "plan_id", "left_semi")
        out["seller_groups"] = sellers.seller_group_targets(sel_roster, sel_groups)
        out["seller_days"] = sellers.seller_daily_targets(sel_roster, daily, r.as_of.year)
    elif not options.recalculate_sellers:
        # The shares behind the stored seller targets are gone with the old roster.
        nobody = roster.filter(F.lit(False))
        out["seller_groups"] = sellers.seller_group_targets(nobody, sel_groups)
        out["seller_days"] = sellers.seller_daily_targets(nobody, daily, r.as_of.year)

    if options.split_companies:
        now = plan_preconditions(t.plans, plan_groups, roster, r.as_of)
        failing = now.filter((F.col("severity") == "error") & F.col("plan_id").isNotNull()).select("plan_id").distinct()
        ok = selected.join(failing, "plan_id", "left_anti")
        elements = companies.company_elements(t.plans, ok)
        cb = companies.company_baselines(elements, base, mapping, r.company_start, r.company_end)
        out["plan_companies"] = companies.company_targets(cb, r.company_start, r.company_end,
                                                          rules.default_growth_pct)
        out["company_seller_days"] = companies.company_seller_daily_sales(
            elements, base, mapping, r.company_start, r.company_end)
        out["company_seller_leaves"] = companies.company_seller_daily_sales(
            elements, base, mapping, r.company_start, r.company_end, by_leaf=True)
        out["company_days"] = companies.company_daily_targets(elements, base, mapping, plan_groups,
                                                              py_start, py_end, rules.daily_growth_pct)
        out["company_day_leaves"] = companies.company_daily_leaf_sales(elements, base, mapping, py_start, py_end)
        out["company_leaf_sellers"] = companies.company_leaf_seller_sales(elements, base, mapping,
                                                                         py_start, py_end)
    out["selected_plans"] = selected
    out["status"] = run_status(out, selected).withColumn("refused", (F.col("table_name") == "plan_groups") & F.lit(refused))
    return out


def run_status(tables: dict[str, DataFrame], selected: DataFrame) -> DataFrame:
    """Rows per output table and selected plan (0 when a plan got none).

    The tables' plan ids are unioned and counted in one aggregation; every
    selected plan gets a row per table name (an exploded array, no join to a
    list of names) so that empty results show as 0.
    """
    names = [name for name, df in tables.items()
             if name not in ("preconditions", "status", "selected_plans") and "plan_id" in df.columns]
    rows = None
    for name in names:
        part = tables[name].select(F.lit(name).alias("table_name"), "plan_id")
        rows = part if rows is None else rows.unionByName(part)
    counts = (rows.join(selected, "plan_id", "left_semi")
              .groupBy("table_name", "plan_id").agg(F.count(F.lit(1)).alias("rows")))
    grid = selected.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"), "plan_id")
    return (grid.join(counts, ["table_name", "plan_id"], "left")
            .select("table_name", "plan_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def write_run(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table of a run into a fresh folder; readers switch only once all are written.

    The status table is counted from the written tables, so no table is
    computed twice.  The plan tables that are also inputs (groups, rosters)
    are written with their declared column types, so the next run reads
    them as it reads the originals.  Returns the written status.
    """
    root = out_dir.rstrip("/")
    written: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if name == "status":
            continue
        if name in STORED_PLAN_TABLES:
            # The next state of a stored plan table keeps that table's declared column types.
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(name).fields])
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        written[name] = df.sparkSession.read.parquet(f"{root}/{name}")
    status = run_status(written, written["selected_plans"]).join(
        tables["status"].filter("refused").select("table_name", "refused").distinct(), "table_name", "left")
    status = status.select("table_name", "plan_id", "rows", F.coalesce("refused", F.lit(False)).alias("refused"))
    status.write.mode("errorifexists").parquet(f"{root}/status")
    return written["selected_plans"].sparkSession.read.parquet(f"{root}/status")
