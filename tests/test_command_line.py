"""The command-line runner finds jobs, applies run parameters and writes the result."""

import tempfile
from datetime import date

import pytest

from salesplan.__main__ import find_job, parse_args, run_from, run_job
from salesplan.jobs import planning
from tests.helpers import assert_same_rows, spark_rows, tables_dir


def test_arguments_become_run_parameters():
    args = parse_args(["current_tier_by_company", "/data", "--output", "/out", "--as-of", "2025-03-10",
                       "--plan-month", "2025-03-01", "--fact-path", "/fact/sales_fact"])
    run = run_from(args)
    assert (run.as_of, run.plan_month, run.fact_path) == (date(2025, 3, 10), date(2025, 3, 1), "/fact/sales_fact")
    assert run.review_month == date(2025, 5, 1)  # not given: the default stays


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("month_window")  # a helper, not a job over a folder of tables


def test_run_writes_the_jobs_result(spark):
    folder = tables_dir("sf0.001")
    out = f"{tempfile.mkdtemp(prefix='cli-')}/baselines"
    run_job(spark, parse_args(["group_baselines", folder, "--output", out]))
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(planning.group_baselines(spark, folder)))


def test_run_keeps_the_jobs_tables_in_out_dir(spark):
    folder = tables_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="cli-")
    run_job(spark, parse_args(["load_sales_fact", folder, "--output", f"{root}/result", "--out-dir", f"{root}/kept"]))
    result = spark.read.parquet(f"{root}/result")
    stored = spark.read.parquet(f"{root}/kept/sales_fact").drop("billing_month")
    assert result.count() > 0
    assert_same_rows(spark_rows(stored, result.columns), spark_rows(result))
