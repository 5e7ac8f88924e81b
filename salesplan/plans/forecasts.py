"""Forecasts of plan groups' revenue from the months before the plan's own."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesplan.functions.money import SUM_TYPE, sum_money
from salesplan.plans.common import mapped_sales

#: Months a forecast looks back on.
HISTORY_MONTHS = 12


def _median(values: Column) -> Column:
    """Median of an array of doubles; NULL for an empty one."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = lambda at: F.get(ordered, F.floor(at).cast("int"))
    return (middle((n - 1) / 2) + middle(n / 2)) / 2


def forecast_group_revenue(base: DataFrame, mapping: DataFrame, plan_groups: DataFrame, plans: DataFrame,
                           growth_pct: Decimal = Decimal(10)) -> DataFrame:
    """Per listed group of ``plans``: forecast for the plan's month, last year's revenue grown, and the actual revenue.

    The forecast is the median of the group's monthly revenue over the twelve
    months before the plan's month, so single huge sales, which land in a few
    months only, don't move it.  A month without sales counts as 0, but months
    before the group's first sale in that span don't count.  A group that sold
    nothing then is forecast at 0.
    """
    listed = (plan_groups.select("plan_id", "group_id").distinct()
              .join(plans.select("plan_id", F.trunc("effective_date", "month").alias("month")), "plan_id"))
    monthly = (mapped_sales(base.withColumn("sold", F.trunc("day", "month")), mapping, ["sold"])
               .groupBy("plan_id", "group_id", "sold").agg(sum_money(F.col("net")).alias("net")))
    back = F.months_between("month", "sold").cast("int")
    in_history = back.between(1, HISTORY_MONTHS)
    net = F.coalesce("net", F.lit(0))
    sums = (listed.join(monthly, ["plan_id", "group_id"], "left").groupBy("plan_id", "group_id", "month").agg(
        F.sum(F.when(back == 0, net)).alias("actual"), F.sum(F.when(back == 12, net)).alias("last_year"),
        F.collect_list(F.when(in_history, net.cast("double"))).alias("sold"),
        F.coalesce(F.max(F.when(in_history, back)), F.lit(0)).alias("months")))
    quiet = F.array_repeat(F.lit(0.0), F.col("months") - F.size("sold"))
    return sums.select(
        "plan_id", "group_id", "month",
        F.coalesce(_median(F.concat("sold", quiet)), F.lit(0.0)).alias("forecast"),
        (F.coalesce("last_year", F.lit(0)).cast("double") * F.lit(1.0 + float(growth_pct) / 100.0)).alias("rule"),
        F.coalesce("actual", F.lit(0)).cast(SUM_TYPE).alias("actual"))
