"""The whole planning run, checked by what must hold between its tables.

The run has no single fixed result (it stamps run time and renumbers rows),
so these tests state the relations a planner relies on: selected plans get
the copied groups, other plans keep theirs, daily revenue adds up to the
copied baselines, allocations follow the roster shares, and the status table
counts what was produced.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.jobs.reference_sql import unstamped_queries
from salesplan.plans.pipeline import configure_targets, write_run
from salesplan.sources.tables import Tables
from tests.helpers import duck, tables_dir

RUN = PlanningRun()
SELECTED = (52, 53, 54)  # the active plans of June 2025; plan 49 (May 2025) is the copy source


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run_tables(request, spark):
    folder = tables_dir(request.param)
    t = Tables(spark, folder)
    out = configure_targets(t, RUN)
    return folder, t, out


def _value(v):
    # Roster shares are doubles in the run's output and decimals in the stored table.
    return round(float(v), 6) if isinstance(v, (Decimal, float)) else v


def _rows(df, cols):
    return sorted((tuple(_value(v) for v in r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_selected_plans_get_the_copied_groups(run_tables):
    folder, _, out = run_tables
    con = duck(folder)
    copied = con.execute(
        f"SELECT group_id, baseline, growth_pct, target FROM ({unstamped_queries()['copy_plan_targets']})"
    ).fetchall()
    want = sorted(tuple(_value(v) for v in r) for r in copied)
    for plan in SELECTED:
        got = _rows(out["plan_groups"].filter(F.col("plan_id") == plan), ["group_id", "baseline", "growth_pct", "target"])
        assert got == want, plan
        seqs = sorted(r[0] for r in out["plan_groups"].filter(F.col("plan_id") == plan).select("group_seq").collect())
        assert seqs == list(range(1, len(seqs) + 1))


def test_other_plans_keep_their_rows(run_tables):
    _, t, out = run_tables
    others = ~F.col("plan_id").isin(list(SELECTED))
    cols = t.plan_groups.columns
    assert _rows(out["plan_groups"].filter(others), cols) == _rows(t.plan_groups.filter(others), cols)
    cols = t.plan_sellers.columns
    assert _rows(out["plan_sellers"].filter(others), cols) == _rows(t.plan_sellers.filter(others), cols)


def test_daily_revenue_adds_up_to_the_copied_baselines(run_tables):
    _, _, out = run_tables
    days = out["group_days"].groupBy("plan_id", "group_id").agg(F.sum("revenue").alias("revenue"))
    groups = out["plan_groups"].filter(F.col("plan_id").isin(list(SELECTED)) & (F.col("baseline") != 0))
    pairs = groups.join(days, ["plan_id", "group_id"], "full_outer").select("plan_id", "group_id", "baseline",
                                                                              "revenue").collect()
    assert pairs
    for r in pairs:
        assert r["baseline"] is not None and r["revenue"] is not None, r
        assert abs(r["baseline"] - r["revenue"]) < Decimal("0.000001"), r


def test_allocations_follow_roster_shares(run_tables):
    _, _, out = run_tables
    roster = out["plan_sellers"].filter(F.col("plan_id").isin(list(SELECTED)))
    groups = out["plan_groups"].filter(F.col("plan_id").isin(list(SELECTED)))
    alloc = out["seller_groups"]
    n_roster = roster.groupBy("plan_id").count().collect()
    n_groups = {r["plan_id"]: r["count"] for r in groups.groupBy("plan_id").count().collect()}
    n_alloc = {r["plan_id"]: r["count"] for r in alloc.groupBy("plan_id").count().collect()}
    for r in n_roster:
        assert n_alloc.get(r["plan_id"], 0) == r["count"] * max(n_groups.get(r["plan_id"], 0), 1)
    checked = (alloc.join(groups.select("plan_id", "group_seq", F.col("target").alias("_group_target")),
                          ["plan_id", "group_seq"], "inner")
               .join(roster.select("plan_id", "seller_seq", F.col("share_pct").alias("_share")),
                     ["plan_id", "seller_seq"], "inner")
               .filter(F.col("_share").isNotNull() & F.col("_group_target").isNotNull()))
    assert checked.count() > 0
    for r in checked.select("target", "_group_target", "_share").collect():
        want = float(r["_group_target"]) * float(r["_share"]) / 100
        assert abs(float(r["target"]) - want) <= 1e-4 + 1e-9 * abs(want), r


def test_status_counts_every_table(run_tables):
    _, _, out = run_tables
    status = {(r["table_name"], r["plan_id"]): r["rows"] for r in out["status"].collect()}
    for name, df in out.items():
        if name in ("status", "preconditions", "selected_plans") or "plan_id" not in df.columns:
            continue
        counts = {r["plan_id"]: r["count"] for r in df.filter(F.col("plan_id").isin(list(SELECTED)))
                  .groupBy("plan_id").count().collect()}
        for plan in SELECTED:
            assert status[(name, plan)] == counts.get(plan, 0), (name, plan)


def test_written_run_counts_the_written_tables(run_tables, scratch):
    _, _, out = run_tables
    status = write_run(out, f"{scratch}/run")
    assert _rows(status, ["table_name", "plan_id", "rows"]) == _rows(out["status"], ["table_name", "plan_id", "rows"])
    spark = status.sparkSession
    for name in out:
        assert spark.read.parquet(f"{scratch}/run/{name}").columns == out[name].columns
    from salesplan.sources.tables import schema_of
    for name in ("plan_groups", "plan_sellers"):
        stored = spark.read.parquet(f"{scratch}/run/{name}")
        assert stored.schema.simpleString() == schema_of(name).simpleString()
        assert _rows(stored, stored.columns) == _rows(out[name], stored.columns)


def test_plan_failing_a_check_is_left_out_of_the_company_split_only(spark):
    """December 2025 holds three tier plans with companies, one with an empty and one with a NULL
    company list: those two get no company rows, yet their groups are still planned."""
    from dataclasses import replace
    from datetime import date

    run = replace(RUN, as_of=date(2025, 12, 10), plan_month=date(2025, 12, 1),
                  company_start=date(2025, 11, 1), company_end=date(2025, 11, 30))
    out = configure_targets(Tables(spark, tables_dir("sf0.01")), run)
    failed = {(r["plan_id"], r["check"]) for r in out["preconditions"].collect()}
    assert {(73, "no_companies"), (74, "no_companies")} <= failed
    split = {r["plan_id"] for r in out["plan_companies"].select("plan_id").distinct().collect()}
    assert split == {70, 71, 72}
    planned = {r["plan_id"] for r in out["plan_groups"].filter(F.col("plan_id") >= 70).select("plan_id").distinct()
               .collect()}
    assert {70, 71, 72, 73, 74} <= planned


def test_copy_onto_itself_is_refused(spark):
    from dataclasses import replace

    from salesplan.jobs import planning
    run = replace(RUN, source_plan_id=52, dest_plan_id=52)
    assert planning.copy_plan_targets(spark, tables_dir("sf0.01"), run).count() == 0
