"""Company splits of the selected plans: baselines, targets and daily revenue by company.

A plan lists the companies it splits to in its ``companies`` array; the
elements are exploded once into ``(plan_id, company_seq, company_id,
baseline, growth_pct)`` rows.  Revenue comes from the base aggregate joined
to the plan-group mapping, restricted to the listed companies.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesplan.functions.money import SUM_TYPE, pct_of, sum_money
from salesplan.functions.periods import next_open_day, same_day_in
from salesplan.plans.common import first_row_per, in_days, mapped_sales


def company_elements(plans: DataFrame, plan_ids: DataFrame) -> DataFrame:
    """One row per element of each selected plan's companies list (NULL or empty lists give none)."""
    return (plans.join(plan_ids, "plan_id", "left_semi")
            .select("plan_id", F.explode("companies").alias("_c"))
            .select("plan_id", "_c.company_seq", "_c.company_id", "_c.baseline", "_c.growth_pct"))


def listed_companies(elements: DataFrame) -> DataFrame:
    """Distinct (plan_id, company_id) pairs; a company listed twice counts once."""
    return elements.select("plan_id", "company_id").distinct()


def _company_sales(base: DataFrame, mapping: DataFrame, elements: DataFrame) -> DataFrame:
    return mapped_sales(base, mapping).join(listed_companies(elements), ["plan_id", "company_id"], "left_semi")


def company_baselines(elements: DataFrame, base: DataFrame, mapping: DataFrame, start: date, end: date) -> DataFrame:
    """Each element's baseline: net revenue of its company in the plan's groups over ``[start, end]``.

    When there is no such line, or the sum is NULL, the element keeps its own
    baseline (NULL included).
    """
    sums = (_company_sales(in_days(base, start, end), mapping, elements)
            .groupBy("plan_id", "company_id").agg(sum_money(F.col("net")).alias("_sum")))
    return (elements.join(sums, ["plan_id", "company_id"], "left")
            .select("plan_id", "company_seq", "company_id",
                    F.coalesce(F.col("_sum"), F.col("baseline").cast(SUM_TYPE)).alias("baseline"),
                    "growth_pct"))


def company_targets(baselines: DataFrame, start: date, end: date, default_growth: Decimal = Decimal(10)) -> DataFrame:
    """Weight in the plan's baselines, growth (default 10) and grown target per element."""
    b = F.coalesce(F.col("baseline"), F.lit(0).cast(SUM_TYPE))
    rows = baselines.withColumn("baseline", b.cast(SUM_TYPE))
    total = F.sum("baseline").over(Window.partitionBy("plan_id"))
    growth = F.coalesce(F.col("growth_pct").cast("double"), F.lit(float(default_growth)))
    return rows.select(
        "plan_id", "company_seq", "company_id", "baseline",
        pct_of(F.col("baseline"), total).alias("weight_pct"),
        growth.alias("growth_pct"),
        (F.col("baseline").cast("double") * (F.lit(1.0) + growth / F.lit(100.0))).alias("target"),
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"),
    )


def company_seller_daily_sales(elements: DataFrame, base: DataFrame, mapping: DataFrame, start: date, end: date,
                               by_leaf: bool = False) -> DataFrame:
    """Net revenue by plan, listed company, plan group, day and seller (and leaf with ``by_leaf``)."""
    keys = ["plan_id", "company_id", "group_id"] + (["leaf_id"] if by_leaf else []) + ["day", "seller_id"]
    return (_company_sales(in_days(base, start, end), mapping, elements)
            .groupBy(*keys).agg(sum_money(F.col("net")).alias("revenue")))


def company_daily_targets(elements: DataFrame, base: DataFrame, mapping: DataFrame, plan_groups: DataFrame,
                          start: date, end: date, daily_growth: Decimal = Decimal(10)) -> DataFrame:
    """Per plan, listed company, plan group and day of ``[start, end]``: revenue, weights and a grown target.

    ``weight_pct`` is the day's share of the company's revenue in the group;
    ``group_share_pct`` its share of the group's stored baseline.
    """
    daily = (_company_sales(in_days(base, start, end), mapping, elements)
             .groupBy("plan_id", "company_id", "group_id", "day").agg(sum_money(F.col("net")).alias("revenue")))
    company_group_total = F.sum("revenue").over(Window.partitionBy("plan_id", "company_id", "group_id"))
    stored = first_row_per(plan_groups, ["plan_id", "group_id"], "group_seq", ["baseline"])
    return (daily.join(stored, ["plan_id", "group_id"], "left")
            .select("plan_id", "company_id", "group_id", "day", "revenue",
                    pct_of(F.col("revenue"), company_group_total).alias("weight_pct"),
                    pct_of(F.col("revenue"), F.col("baseline")).alias("group_share_pct"),
                    F.lit(float(daily_growth)).alias("growth_pct"),
                    (F.col("revenue").cast("double") * F.lit(1.0 + float(daily_growth) / 100.0)).alias("target")))


def company_daily_leaf_sales(elements: DataFrame, base: DataFrame, mapping: DataFrame, start: date, end: date) -> DataFrame:
    """Each company daily row's revenue split by the product's own group."""
    return (_company_sales(in_days(base, start, end), mapping, elements)
            .groupBy("plan_id", "company_id", "group_id", "leaf_id", "day")
            .agg(sum_money(F.col("net")).alias("revenue")))


def company_leaf_seller_sales(elements: DataFrame, base: DataFrame, mapping: DataFrame, start: date, end: date,
                              by_leaf: bool = False) -> DataFrame:
    """Seller revenue under each company day leaf row.

    As originally tied, rows exist only where the leaf is itself the plan
    group, and carry the seller's revenue over the whole plan group that
    day.  ``by_leaf=True`` gives the true split per leaf instead.
    """
    sales = _company_sales(in_days(base, start, end), mapping, elements)
    leaves = (sales.groupBy("plan_id", "company_id", "group_id", "leaf_id", "day").agg(F.lit(1).alias("_x"))
              .drop("_x"))
    if by_leaf:
        return (sales.groupBy("plan_id", "company_id", "group_id", "leaf_id", "day", "seller_id")
                .agg(sum_money(F.col("net")).alias("revenue")))
    own = leaves.filter(F.col("leaf_id") == F.col("group_id"))
    per_seller = (sales.groupBy("plan_id", "company_id", "group_id", "day", "seller_id")
                  .agg(sum_money(F.col("net")).alias("revenue")))
    return (own.join(per_seller, ["plan_id", "company_id", "group_id", "day"], "inner")
            .select("plan_id", "company_id", "group_id", "leaf_id", "day", "seller_id", "revenue"))


def company_target_pace(daily_targets: DataFrame, elements: DataFrame, base: DataFrame, mapping: DataFrame,
                        start: date, end: date, holidays: Iterable[tuple[date, int | None]]) -> DataFrame:
    """Per plan, company and day: target and actual revenue, each with its running total.

    ``daily_targets`` (:func:`company_daily_targets`) carry last year's days.
    Each moves to the same day of the year of ``start``, then on to the first
    day its company is open, which may lie after ``end``.  Sales of
    ``[start, end]`` stay on their own day.
    """
    due = next_open_day(same_day_in(F.col("day"), start.year), F.col("company_id"), holidays)
    no_target, no_sale = F.lit(None).cast("double"), F.lit(None).cast(SUM_TYPE)
    targets = (daily_targets.groupBy("plan_id", "company_id", "day").agg(F.sum("target").alias("target"))
               .select("plan_id", "company_id", due.alias("day"), "target", no_sale.alias("actual")))
    sales = (_company_sales(in_days(base, start, end), mapping, elements)
             .select("plan_id", "company_id", "day", no_target.alias("target"), F.col("net").alias("actual")))
    days = targets.unionByName(sales).groupBy("plan_id", "company_id", "day").agg(
        F.coalesce(F.sum("target"), F.lit(0.0)).alias("target"),
        F.coalesce(sum_money(F.col("actual")), F.lit(0)).cast(SUM_TYPE).alias("actual"))
    so_far = Window.partitionBy("plan_id", "company_id").orderBy("day")
    return days.select("*", F.sum("target").over(so_far).alias("target_to_date"),
                       F.sum("actual").over(so_far).cast(SUM_TYPE).alias("actual_to_date"))
