"""Jobs over the sales fact: loading it, the base aggregate and revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.jobs.inputs import JobInputs
from salesplan.operators import analytics
from salesplan.sources.fact import load_sales_fact as _load, write_fact_load, write_partitioned_by_month


def load_sales_fact(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """The conformed sales fact: one row per distinct qualifying invoice line with its net value.

    With ``out_dir`` the fact is written partitioned by billing month, next to
    the quarantined lines (missing invoice) and the unknown-product report.
    """
    j = JobInputs(spark, tables_dir, run)
    t = j.t
    load = _load(t.invoices, t.invoice_items, t.operation_types, t.products, j.rules)
    if out_dir:
        write_fact_load(load, out_dir)
    return load.fact


def daily_leaf_sales(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """The shared base aggregate over the whole span: net revenue per company, seller, leaf and day."""
    base = JobInputs(spark, tables_dir, run).base()
    if out_dir:
        write_partitioned_by_month(base, f"{out_dir}/daily_leaf_sales")
    return base


def monthly_company_revenue(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Net revenue per billing month and company, with the company's share of the month."""
    return analytics.monthly_company_revenue(JobInputs(spark, tables_dir, run).base())


def top_sellers_by_month(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """The five best-selling sellers per month and company."""
    return analytics.top_sellers_by_month(JobInputs(spark, tables_dir, run).base(), 5)


def top_products(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """The twenty products with the highest net revenue over the whole span."""
    j = JobInputs(spark, tables_dir, run)
    return analytics.top_products(j.lines(), j.t.products, 20)


def late_invoice_changes(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Invoices changed after their billing month ended, per billing month and company."""
    j = JobInputs(spark, tables_dir, run)
    return analytics.late_invoice_changes(j.t.invoices, j.lines(with_products=False))


def approx_active_partners(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Approximate distinct buying partners per month and company (HyperLogLog++)."""
    return analytics.approx_active_partners(JobInputs(spark, tables_dir, run).lines(with_products=False))


def approx_line_value_quantiles(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sales-line net value per company."""
    return analytics.approx_line_value_quantiles(JobInputs(spark, tables_dir, run).lines(with_products=False))


def return_and_bonus_share(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Bonus and returned value per billing month and company, as shares of gross sales."""
    j = JobInputs(spark, tables_dir, run)
    return analytics.return_and_bonus_share(j.t.invoices, j.t.invoice_items, j.t.operation_types, j.rules)


def weekday_rolled_days(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Billing dates of the year before ``as_of`` moved to the same day of ``as_of``'s year, off weekends."""
    j = JobInputs(spark, tables_dir, run)
    year = j.run.as_of.year
    return analytics.weekday_rolled_days(j.t.invoices, year - 1, year)


def with_month(df: DataFrame, day_col: str = "day") -> DataFrame:
    return df.withColumn("month", F.trunc(F.col(day_col), "month"))
