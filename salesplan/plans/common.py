"""Helpers shared by the planning steps: plan selection, period filters, numbering and replacement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesplan.functions.money import SUM_TYPE

def plans_effective_on(plans: DataFrame, effective_date: date) -> DataFrame:
    """Ids of the plans whose effective date is ``effective_date``."""
    return plans.filter(F.col("effective_date") == F.lit(effective_date)).select("plan_id").distinct()


def in_days(base: DataFrame, start: date, end: date, day_col: str = "day") -> DataFrame:
    return base.filter(F.col(day_col).between(F.lit(start), F.lit(end)))


def mapped_sales(base: DataFrame, mapping: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Base rows joined to the plan-group mapping on the leaf (one row per plan the leaf counts in).

    Rows without a leaf or without a listed ancestor drop out.  With ``keys``
    the base is first summed up to those columns and the leaf, so every plan
    multiplies as few rows as the caller needs and no popular leaf is large.
    """
    rows = base.filter(F.col("leaf_id").isNotNull())
    if keys is not None:
        rows = rows.groupBy("leaf_id", *keys).agg(F.sum("net").cast(SUM_TYPE).alias("net"))
    return rows.join(mapping.drop("hops"), "leaf_id", "inner")


def first_row_per(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """For each ``keys`` value, ``cols`` of the row with the lowest ``order`` (e.g. lowest group_seq)."""
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def number_within(df: DataFrame, parent: list[str], order: list[Column], name: str,
                  offset: Column | None = None) -> DataFrame:
    """Child numbers 1..n per parent in ``order``, continuing after ``offset`` when given."""
    rn = F.row_number().over(Window.partitionBy(*parent).orderBy(*order))
    if offset is not None:
        rn = rn + offset
    return df.withColumn(name, rn.cast("bigint"))


def replace_plan_rows(existing: DataFrame, fresh: DataFrame, plan_ids: DataFrame) -> DataFrame:
    """Delete-then-insert for the selected plans; other plans' rows stay as they are.

    An empty ``fresh`` still clears the selected plans.
    """
    kept = existing.join(plan_ids.select("plan_id").distinct(), "plan_id", "left_anti")
    return kept.unionByName(fresh.select(*existing.columns))
