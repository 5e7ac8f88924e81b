"""Streaming jobs run to completion over what has arrived (``availableNow``), then read back.

Each job keeps its state (checkpoint, staged input and output tables) in a
folder of its own under the session's shared checkpoint folder, unless a
``state_dir`` is given to resume an earlier run.  ``buckets`` sets how many
key buckets the kept tables are split into; on a cluster size it with
``salesplan.streaming.store.bucket_count`` for the table's expected size, and
keep it fixed for the life of a state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.jobs.inputs import JobInputs
from salesplan.session import new_work_dir
from salesplan.streaming.deletes import FEEDS, start_partner_deletes
from salesplan.streaming.partners import current_partners, start_partner_stream
from salesplan.streaming.sales_fact import start_sales_fact_stream
from salesplan.streaming.store import BUCKETS
from salesplan.streaming.surveys import start_survey_check


def source_glob(tables_dir: str, name: str) -> str:
    """Stream source path of a table stored as ``name.parquet`` (a file or a folder of files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def stream_sales_fact(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                      state_dir: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """The sales fact kept current from invoice header and line streams."""
    j = JobInputs(spark, tables_dir, run)
    state_dir = state_dir or new_work_dir(spark, "sales-fact-stream")
    query, updater = start_sales_fact_stream(
        spark, source_glob(tables_dir, "invoices"), source_glob(tables_dir, "invoice_items"),
        j.t.operation_types, j.t.products, state_dir, j.rules, buckets=buckets)
    query.awaitTermination()
    return updater.fact(spark)


def daily_company_revenue_stream(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                                 state_dir: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Daily net revenue per company kept current as invoices and lines arrive."""
    j = JobInputs(spark, tables_dir, run)
    state_dir = state_dir or new_work_dir(spark, "daily-revenue-stream")
    query, updater = start_sales_fact_stream(
        spark, source_glob(tables_dir, "invoices"), source_glob(tables_dir, "invoice_items"),
        j.t.operation_types, j.t.products, state_dir, j.rules, with_daily=True, buckets=buckets)
    query.awaitTermination()
    return updater.daily(spark)


def stream_partner_changes(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                           state_dir: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """The partner master kept current from the change stream, with rejections, audit and flag."""
    j = JobInputs(spark, tables_dir, run)
    state_dir = state_dir or new_work_dir(spark, "partner-stream")
    query, _ = start_partner_stream(spark, source_glob(tables_dir, "partner_changes"),
                                    source_glob(tables_dir, "invoices"), j.t.operation_types, state_dir, buckets=buckets)
    query.awaitTermination()
    return current_partners(spark, state_dir)


def stream_partner_deletes(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                           state_dir: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Every row removed or changed because its partner was deleted, as deletes, records and invoices arrive."""
    j = JobInputs(spark, tables_dir, run)
    query, deletes = start_partner_deletes(
        spark, {name: source_glob(tables_dir, name) for name in FEEDS}, j.t.sellers, j.t.portfolios,
        state_dir or new_work_dir(spark, "partner-deletes"), buckets=buckets, protected=j.rules.protected_ids)
    query.awaitTermination()
    return deletes.effects(spark)


def stream_surveys(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                   state_dir: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Contracts stamped by their partner's surveys, and surveys rejected without a contract, as both arrive."""
    query, check = start_survey_check(spark, source_glob(tables_dir, "records"),
                                      state_dir or new_work_dir(spark, "survey-check"), buckets=buckets)
    query.awaitTermination()
    contracts = check.contracts(spark).withColumn("rejected", F.lit(False)).withColumn("source", F.lit("contracts"))
    both = contracts.unionByName(check.surveys(spark).withColumn("source", F.lit("surveys")))
    return both.select("row_id", "source", "partner_id", "surveyed_at", "rejected")
