"""Shared inputs of the jobs: tables, sales lines, the base aggregate and the plan-group mapping."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.operators.hierarchy import group_ancestors, nearest_plan_group
from salesplan.sources.fact import daily_leaf_sales, run_lines
from salesplan.sources.tables import Tables
from salesplan.streaming.store import materialize


class JobInputs:
    def __init__(self, spark: SparkSession, tables_dir: str, run: PlanningRun | None = None):
        self.spark = spark
        self.run = run or PlanningRun()
        self.rules = self.run.rules
        self.t = Tables(spark, tables_dir)

    def lines(self, start: date | None = None, end: date | None = None, with_products: bool = True) -> DataFrame:
        return run_lines(self.t, self.run, start, end, with_products)

    def base(self, start: date | None = None, end: date | None = None) -> DataFrame:
        return daily_leaf_sales(self.lines(start, end))

    def plans_base(self, months_back: int) -> DataFrame:
        """The base aggregate over the span of all plans' months, ``months_back`` months earlier.

        The span is two dates read from the small plan table; with it the scan
        of the invoices leaves out all others.
        """
        month = F.add_months(F.trunc("effective_date", "month"), -months_back)
        first, last = self.t.plans.agg(F.min(month), F.max(F.last_day(month))).first()
        if first is None:
            return self.base().filter(F.lit(False))
        return self.base(first, last)

    def shared_base(self, *ranges: tuple[date, date]) -> DataFrame:
        """One base aggregate over several day ranges, computed once and checkpointed.

        For reports that read the base more than once (two periods, or two
        roll-ups with different filters): Catalyst would push each consumer's
        day filter into its own join of the lines, scanning the undated line
        table once per consumer.  Here the lines are read once for all ranges
        and every consumer reads the (much smaller) checkpointed aggregate.
        With a stored fact each consumer already reads only its own billing
        months, so nothing is checkpointed.
        """
        lo = min(a for a, _ in ranges)
        hi = max(b for _, b in ranges)
        in_any = F.lit(False)
        for a, b in ranges:
            in_any = in_any | F.col("day").between(F.lit(a), F.lit(b))
        base = daily_leaf_sales(self.lines(lo, hi).filter(in_any))
        return base if self.run.fact_path else materialize(base)

    def ancestors(self) -> DataFrame:
        return group_ancestors(self.t.product_groups, self.rules.max_hops)

    def mapping(self, plan_groups: DataFrame | None = None) -> DataFrame:
        return nearest_plan_group(self.ancestors(), self.t.plan_groups if plan_groups is None else plan_groups)

    def plan_groups_of(self, plan_ids: DataFrame) -> DataFrame:
        return self.t.plan_groups.join(plan_ids.select("plan_id").distinct(), "plan_id", "left_semi")

    def companies(self) -> DataFrame:
        """Distinct company ids present in invoices."""
        return self.t.invoices.select("company_id").distinct()

    def now(self):
        return F.localtimestamp()
