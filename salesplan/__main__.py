"""Run one job from the command line, e.g. under ``spark-submit``.

    spark-submit --py-files salesplan.zip salesplan/__main__.py group_baselines \\
        s3://bucket/erp/extracts --output s3://bucket/reports/baselines \\
        --as-of 2025-06-10 --plan-month 2025-06-01 --input-bytes 100000000000000 --cores 8000

(``python -m salesplan ...`` runs the same with a local session.)

The job's result is written as Parquet to ``--output``.  Jobs that keep
tables of their own (the fact load, the planning run, the partner and
session upkeep) also take ``--out-dir``.  ``--input-bytes`` and ``--cores``
size shuffle partitions, scan splits and the skew threshold for the run
(``salesplan.session.scale_settings``); ``--fact-path`` makes reports read the
stored, month-partitioned fact.
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import replace
from datetime import date

from salesplan.config import PlanningRun
from salesplan.jobs import facts, masterdata, planning, streams, targets
from salesplan.session import build_session, scale_settings

JOB_MODULES = (facts, planning, targets, masterdata, streams)


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def _date(text: str) -> date:
    return date.fromisoformat(text)


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="salesplan", description="Run one salesplan job over a folder of tables.")
    p.add_argument("job", help="job name, e.g. group_baselines or configure_targets")
    p.add_argument("tables_dir", help="folder holding <table>.parquet for every input table")
    p.add_argument("--output", required=True, help="where the job's result is written as Parquet")
    p.add_argument("--out-dir", help="folder for the tables a job keeps (fact load, planning run, upkeep)")
    p.add_argument("--as-of", type=_date, help="the run's clock (YYYY-MM-DD)")
    p.add_argument("--plan-month", type=_date, help="first day of the month whose plans are worked on")
    p.add_argument("--review-month", type=_date, help="first day of the month the attainment reports review")
    p.add_argument("--fact-path", help="stored sales fact to read lines from (<out-dir of the load>/sales_fact)")
    p.add_argument("--input-bytes", type=int, help="compressed size of the inputs, to size partitions")
    p.add_argument("--cores", type=int, help="total executor cores of the cluster, to size partitions")
    return p.parse_args(argv)


def run_from(args: argparse.Namespace) -> PlanningRun:
    run = PlanningRun()
    changes = {"as_of": args.as_of, "plan_month": args.plan_month, "review_month": args.review_month,
               "fact_path": args.fact_path}
    return replace(run, **{k: v for k, v in changes.items() if v is not None})


def run_job(spark, args: argparse.Namespace) -> None:
    """Run the job named in ``args`` on ``spark`` and write its result to ``args.output``."""
    job = find_job(args.job)
    kwargs = {"out_dir": args.out_dir} if args.out_dir and "out_dir" in inspect.signature(job).parameters else {}
    result = job(spark, args.tables_dir, run_from(args), **kwargs)
    result.write.mode("errorifexists").parquet(args.output)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    find_job(args.job)
    extra = scale_settings(args.input_bytes, args.cores) if args.input_bytes and args.cores else None
    spark = build_session(app_name=f"salesplan-{args.job}", extra=extra)
    try:
        run_job(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
