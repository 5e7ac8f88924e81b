"""Stored plan tables: replacing the rows of the plans a job worked on, and leaving all others."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.plans.common import replace_plan_rows
from salesplan.streaming.store import finish_replacement, none_yet, replace_table


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` for a job that will replace rows of it; None when nothing was written yet."""
    finish_replacement(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        none_yet(error)
        return None


def store_plans(fresh: DataFrame, plan_ids: DataFrame, path: str, initial: DataFrame | None = None) -> DataFrame:
    """Put ``fresh`` in place of the stored rows of ``plan_ids`` and return the stored table.

    The first time, other plans' rows come from ``initial``.  A rerun leaves
    the same rows, and an empty ``fresh`` clears the plans.
    """
    spark = fresh.sparkSession
    before = stored_table(spark, path)
    before = initial if before is None else before
    if before is not None:
        typed = fresh.select(*[F.col(f.name).cast(f.dataType) for f in before.schema.fields])
        fresh = replace_plan_rows(before, typed, plan_ids)
    replace_table(spark, fresh, path)
    return spark.read.parquet(path)


def clear_plans(spark: SparkSession, plan_ids: DataFrame, path: str) -> None:
    """Remove the stored rows of ``plan_ids``, if there is a table."""
    before = stored_table(spark, path)
    if before is not None:
        store_plans(before.filter(F.lit(False)), plan_ids, path)


def store_status(table: DataFrame, name: str, plan_ids: DataFrame, out_dir: str, refused: bool | None = None) -> None:
    """Write how many rows of ``table`` each plan has now; by default a plan without rows counts as refused."""
    counts = table.join(plan_ids, "plan_id", "left_semi").groupBy("plan_id").agg(F.count(F.lit(1)).alias("rows"))
    rows = F.coalesce("rows", F.lit(0))
    status = plan_ids.join(counts, "plan_id", "left").select(
        F.lit(name).alias("table_name"), "plan_id", rows.alias("rows"),
        (rows == 0 if refused is None else F.lit(refused)).alias("refused"))
    replace_table(table.sparkSession, status, f"{out_dir}/status")
