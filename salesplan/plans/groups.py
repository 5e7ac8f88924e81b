"""Plan groups: last year's baselines, copying and recalculating targets, and daily targets."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesplan.functions.money import AMOUNT_TYPE, SUM_TYPE, grown, pct_of, sum_money
from salesplan.plans.common import first_row_per, in_days, mapped_sales, number_within

PLAN_GROUP_COLUMNS = ["plan_id", "group_seq", "group_id", "baseline", "growth_pct", "target", "user_id", "created_at"]


def group_baselines(base: DataFrame, mapping: DataFrame, start: date, end: date) -> DataFrame:
    """Net revenue per plan group over ``[start, end]``, with the plan's total.

    Only groups with at least one mapped line get a row; revenue is NULL when
    every mapped line is NULL.
    """
    per_group = (mapped_sales(in_days(base, start, end), mapping, [])
                 .groupBy("plan_id", "group_id").agg(sum_money(F.col("net")).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("plan_id")).cast(SUM_TYPE)
    return per_group.withColumn("plan_total", total)


def copy_plan_groups(source_groups: DataFrame, baselines: DataFrame, dest_plan_id: int, user_id: int,
                     created_at, default_growth: Decimal = Decimal(10)) -> DataFrame:
    """The destination plan's new groups, copied from the source plan's listed groups.

    A group that sold last year (non-NULL revenue) gets that revenue as
    baseline, growth 10 and the grown target; the others get baseline,
    growth and target 0.  Sold groups are numbered first, each part by
    group id.  ``source_groups`` and ``baselines`` are already restricted to
    the source plan.
    """
    groups = source_groups.select("group_id").distinct()
    sold = baselines.filter(F.col("revenue").isNotNull()).select("group_id", "revenue")
    rows = groups.join(sold, "group_id", "left")
    has_sales = F.col("revenue").isNotNull()
    zero = F.lit(0).cast(AMOUNT_TYPE)
    rows = rows.select(
        F.lit(dest_plan_id).cast("bigint").alias("plan_id"),
        "group_id",
        F.when(has_sales, F.col("revenue").cast(AMOUNT_TYPE)).otherwise(zero).alias("baseline"),
        F.when(has_sales, F.lit(default_growth)).otherwise(F.lit(0)).cast("decimal(17,10)").alias("growth_pct"),
        F.when(has_sales, grown(F.col("revenue"), F.lit(default_growth))).otherwise(zero)
        .cast(AMOUNT_TYPE).alias("target"),
        F.lit(user_id).cast("bigint").alias("user_id"),
        created_at.cast("timestamp_ntz").alias("created_at"),
        has_sales.alias("_sold"),
    )
    rows = number_within(rows, ["plan_id"], [F.col("_sold").desc(), F.col("group_id")], "group_seq")
    return rows.select(*PLAN_GROUP_COLUMNS)


def recalculate_plan_groups(plan_groups: DataFrame, baselines: DataFrame, plan_ids: DataFrame,
                            default_growth: Decimal = Decimal(10)) -> DataFrame:
    """Every plan_groups row after refreshing the selected plans from last year's revenue.

    A selected plan's group with non-NULL revenue gets baseline = revenue and
    target = grown by its own growth (10 when NULL); growth is unchanged.
    Everything else keeps its values.  A marker column, not ``coalesce``,
    tells "no sales" from "sales summing to NULL".
    """
    fresh = (baselines.filter(F.col("revenue").isNotNull())
             .join(plan_ids.select("plan_id").distinct(), "plan_id", "left_semi")
             .select("plan_id", "group_id", F.col("revenue").alias("_revenue"), F.lit(True).alias("_hit")))
    joined = plan_groups.join(fresh, ["plan_id", "group_id"], "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        "plan_id", "group_seq", "group_id",
        F.when(hit, F.col("_revenue").cast(AMOUNT_TYPE)).otherwise(F.col("baseline")).alias("baseline"),
        "growth_pct",
        F.when(hit, grown(F.col("_revenue"), F.col("growth_pct"), default_growth).cast(AMOUNT_TYPE))
        .otherwise(F.col("target")).alias("target"),
        "user_id", "created_at",
    )


def group_daily_targets(base: DataFrame, mapping: DataFrame, start: date, end: date,
                        daily_growth: Decimal = Decimal(10)) -> DataFrame:
    """Per plan group and day of ``[start, end]`` with sales: revenue, weight and a grown daily target.

    Days stay in the source period.  ``weight_pct`` is the day's share of the
    group's period revenue; growth is always ``daily_growth`` whatever the
    group's own growth, so the days need not add up to the monthly target.
    """
    daily = (mapped_sales(in_days(base, start, end), mapping, ["day"])
             .groupBy("plan_id", "group_id", "day").agg(sum_money(F.col("net")).alias("revenue")))
    group_total = F.sum("revenue").over(Window.partitionBy("plan_id", "group_id"))
    daily = number_within(daily, ["plan_id", "group_id"], [F.col("day")], "day_seq")
    return daily.select(
        "plan_id", "group_id", "day", "day_seq", "revenue",
        pct_of(F.col("revenue"), group_total).alias("weight_pct"),
        F.lit(float(daily_growth)).alias("growth_pct"),
        F.round(F.col("revenue") * F.lit(Decimal(100) + daily_growth).cast("decimal(20,10)")
                / F.lit(100).cast("decimal(3,0)"), 6).cast(SUM_TYPE).alias("target"),
    )


def plan_days(daily: DataFrame, plan_groups: DataFrame) -> DataFrame:
    """One header per plan and sales day: the day's lowest group and that group's monthly baseline."""
    heads = daily.groupBy("plan_id", "day").agg(F.min("group_id").alias("group_id"))
    baselines = first_row_per(plan_groups, ["plan_id", "group_id"], "group_seq", ["baseline"])
    return heads.join(baselines, ["plan_id", "group_id"], "left").select("plan_id", "day", "group_id", "baseline")


def plan_day_groups(daily: DataFrame) -> DataFrame:
    """The daily group targets keyed day first, numbered 1..n within each plan day by group id."""
    out = number_within(daily, ["plan_id", "day"], [F.col("group_id")], "row_seq")
    return out.select("plan_id", "day", "row_seq", "group_id", "revenue", "weight_pct", "growth_pct", "target")
