"""Jobs on the smaller ERP tables and on requests for changes: cascading deletes, surveys and contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.jobs.inputs import JobInputs
from salesplan.jobs.masterdata import apply_partner_changes
from salesplan.operators import partners, surveys
from salesplan.streaming.store import replace_table

#: Records that belong to a partner, and those filed under an owner of any type.
PARTNER_RECORDS = ("contacts", "visits", "units", "contracts", "surveys")
OWNED_RECORDS = ("attachments", "images")


def _records(spark: SparkSession, tables_dir: str, source: str, *columns: str) -> DataFrame:
    rows = spark.read.parquet(f"{tables_dir}/records.parquet")
    return rows.filter(F.col("source") == source).select("row_id", *columns)


def _requests(spark: SparkSession, tables_dir: str, action: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/requests.parquet").filter(F.col("action") == action)


def _finish(before: dict[str, DataFrame], after: dict[str, DataFrame], out_dir: str | None) -> DataFrame:
    """Rows per table before and after; with ``out_dir`` the next state of each table is written there first."""
    if out_dir:
        for name, df in after.items():
            replace_table(df.sparkSession, df, f"{out_dir}/{name}")
        after = {name: df.sparkSession.read.parquet(f"{out_dir}/{name}") for name, df in after.items()}
    tagged = None
    for name in after:
        for df, old in ((before[name], 1), (after[name], 0)):
            part = df.agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), F.lit(old).alias("old"), "n")
            tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("table_name").agg(F.sum(F.col("n") * F.col("old")).alias("rows_before"),
                                            F.sum(F.col("n") * (1 - F.col("old"))).alias("rows_after"))


def partners_to_delete(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Partners whose requested delete is allowed: not protected, and in no invoice."""
    j = JobInputs(spark, tables_dir, run)
    asked = _requests(spark, tables_dir, "partner_delete").select(
        F.col("request_id").alias("change_seq"), F.lit("D").alias("op"), "partner_id").filter("partner_id is not null")
    refused = partners.guard_deletes(asked, [j.t.invoices], j.rules.protected_ids)
    return partners.deleted_partners(asked, refused)


def cascade_partner_delete(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Carry out the allowed partner deletes: the partner goes with its own records, portfolio, and owned files.

    The partner table is that of ``apply_partner_changes``.  Files are filed
    under an owner type; only those of type ``P`` belong to a partner.  Returns
    rows per table before and after.
    """
    deleted = partners_to_delete(spark, tables_dir, run)
    children = {name: _records(spark, tables_dir, name, "partner_id") for name in PARTNER_RECORDS}
    children["portfolios"] = spark.read.parquet(f"{tables_dir}/portfolios.parquet")
    children["partners"] = apply_partner_changes(spark, tables_dir, run)
    owned = {name: _records(spark, tables_dir, name, "owner_type", "owner_id") for name in OWNED_RECORDS}
    after = partners.cascade_delete({n: (df, "partner_id") for n, df in children.items()}, deleted,
                                    {n: (df, "owner_type", "owner_id") for n, df in owned.items()}, owner_type="P")
    return _finish(children | owned, after, out_dir)


def cascade_user_delete(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Carry out the requested user deletes, the administrator's excepted, with the users' log rows."""
    j = JobInputs(spark, tables_dir, run)
    deleted = (_requests(spark, tables_dir, "user_delete").select("user_id").distinct()
               .filter(~F.col("user_id").isin(list(j.rules.protected_ids))))
    before = {"users": j.t.users, "user_log": _records(spark, tables_dir, "user_log", "user_id")}
    return _finish(before, partners.cascade_delete({n: (df, "user_id") for n, df in before.items()}, deleted), out_dir)


def _surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir, "surveys", "partner_id", "surveyed_at").withColumnRenamed("row_id", "survey_id")


def validate_surveys(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Surveys to reject because their partner has no contract."""
    return surveys.validate_surveys(_surveys(spark, tables_dir), _records(spark, tables_dir, "contracts", "partner_id"))


def stamp_contracts(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Every contract, stamped with the time of its partner's latest survey."""
    contracts = _records(spark, tables_dir, "contracts", "partner_id", "surveyed_at")
    return surveys.stamp_contracts(contracts.withColumnRenamed("row_id", "contract_id"), _surveys(spark, tables_dir))
