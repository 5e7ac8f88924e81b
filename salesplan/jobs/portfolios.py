"""Jobs on customer portfolios: the transfer log, transfers, leavers' partners and a yearly review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.jobs.inputs import JobInputs
from salesplan.operators import portfolio
from salesplan.streaming.store import materialize, replace_table


def _regions(j: JobInputs) -> DataFrame:
    return j.t.records.filter(F.col("source") == "sales_regions").select("region_id")


def _checked_log(j: JobInputs) -> DataFrame:
    return portfolio.check_transfer_log(j.t.transfer_log, j.t.sellers.select("seller_id"), j.t.users.select("user_id"),
                                        _regions(j), j.t.partner_changes.select("partner_id"))


def _year_lines(j: JobInputs) -> DataFrame:
    """Sales lines billed in the run's year."""
    year = j.run.as_of.year
    return j.lines(date(year, 1, 1), date(year, 12, 31), with_products=False)


def load_transfer_log(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The portfolio transfer log in its declared types, without lines that break them.

    With ``out_dir`` the log is written there, and the other lines as delivered
    next to it, each with the columns at fault and why.  A delivery is the
    whole log, so loading it again leaves the same tables.
    """
    checked = _checked_log(JobInputs(spark, tables_dir, run))
    if out_dir:
        checked = materialize(checked)
    log = checked.filter(F.size("faults") == 0).select("line_no", *portfolio.LOG_COLUMNS)
    if out_dir:
        replace_table(spark, log, f"{out_dir}/transfer_log")
        replace_table(spark, checked.filter(F.size("faults") > 0).select("line_no", "given.*", "faults"),
                      f"{out_dir}/transfer_log_quarantine")
    return log


def transfer_portfolio(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Carry out the requested transfers of partners between sellers; returns the new rows of the transfer log.

    Requests naming an unknown partner, seller or region, or a value over its
    limit, are refused.  With ``out_dir`` the next portfolios, the new log rows
    and the refused requests are written there.
    """
    j = JobInputs(spark, tables_dir, run)
    asked = j.t.requests.filter(F.col("action") == "transfer").select(
        "request_id", "requested_at", "partner_id", "new_seller_id", "kind", "region_id", "restore_code")
    partners = j.t.partner_changes.select("partner_id").union(j.t.portfolios.select("partner_id"))
    checked = materialize(portfolio.check_transfers(asked, j.t.sellers.select("seller_id"), _regions(j), partners))
    last_id = _checked_log(j).filter(F.size("faults") == 0).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    after, log = portfolio.transfer_portfolio(j.t.portfolios, checked.filter(F.size("faults") == 0), last_id, j.run.user_id)
    if out_dir:
        replace_table(spark, after, f"{out_dir}/portfolios")
        replace_table(spark, log, f"{out_dir}/transfers")
        replace_table(spark, checked.filter(F.size("faults") > 0), f"{out_dir}/refused_transfers")
    return log


def divide_portfolios(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Partners of sellers who left, shared out evenly by the year's revenue among the active sellers of the team."""
    j = JobInputs(spark, tables_dir, run)
    return portfolio.divide_portfolios(j.t.portfolios, j.t.sellers, _year_lines(j))


def portfolio_review(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per seller's portfolio: partners, buyers, their revenue this year, and how much of it other sellers sold."""
    j = JobInputs(spark, tables_dir, run)
    return portfolio.portfolio_review(j.t.portfolios, _year_lines(j))


def holder_revenue_by_month(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per month and seller: revenue of the partners they held on the day of each sale, and the part they sold themself."""
    j = JobInputs(spark, tables_dir, run)
    log = _checked_log(j).filter(F.size("faults") == 0)
    return portfolio.holder_revenue_by_month(j.lines(with_products=False), log, j.t.portfolios)
