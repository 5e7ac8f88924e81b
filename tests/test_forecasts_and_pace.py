"""Open days, revenue forecasts and holders of partners, on small made-up rows and on the samples."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesplan.functions.periods import next_open_day
from salesplan.jobs import targets
from salesplan.operators.portfolio import holder_revenue_by_month
from salesplan.plans.forecasts import forecast_group_revenue
from tests.helpers import tables_dir


def test_next_open_day(spark):
    # Two whole weeks of holidays for company 1, and one Monday for all.
    holidays = [(date(2025, 6, 2) + timedelta(days=d), 1) for d in range(14)] + [(date(2025, 6, 16), None)]
    days = [date(2025, 5, 30) + timedelta(days=d) for d in range(20)]
    rows = spark.createDataFrame([(c, d) for c in (1, 2, None) for d in days], "company_id long, day date")
    for r in rows.withColumn("due", next_open_day(F.col("day"), F.col("company_id"), holidays)).collect():
        want = r["day"]
        while want.weekday() >= 5 or (want, None) in holidays or (want, r["company_id"]) in holidays:
            want += timedelta(days=1)
        assert r["due"] == want
    assert rows.filter(next_open_day(F.col("day"), F.col("company_id"), []) < F.col("day")).isEmpty()


def forecasts(spark, sales):
    """Forecast, rule and actual of group 1 and of the unsold group 2 in June 2025."""
    base = spark.createDataFrame([(1, d, None if n is None else Decimal(n)) for d, n in sales],
                                 "leaf_id long, day date, net decimal(38,6)")
    mapping = spark.createDataFrame([(7, 1, 1, 0)], "plan_id long, leaf_id long, group_id long, hops int")
    groups = spark.createDataFrame([(7, 1), (7, 1), (7, 2)], "plan_id long, group_id long")
    plans = spark.createDataFrame([(7, date(2025, 6, 15))], "plan_id long, effective_date date")
    rows = forecast_group_revenue(base, mapping, groups, plans).collect()
    return {r["group_id"]: (r["forecast"], round(r["rule"], 6), r["actual"]) for r in rows}


def test_forecast_is_the_median_of_earlier_months(spark):
    steady = [(date(2024, 6 + m, 3), 100 + m) for m in range(7)]            # June to December 2024
    before = [(date(2024, 5, 31), 9_999)]                                      # thirteen months back
    assert forecasts(spark, before + steady)[1] == (100.5, 110.0, 0)           # five quiet months count as 0
    huge = [(date(2024, 9, 9), 1_000_000), (date(2025, 1, 1), None)]
    later = [(date(2025, 6, 1), 5), (date(2025, 7, 1), 70)]
    got = forecasts(spark, before + steady + huge + later)
    assert got == {1: (100.5, 110.0, 5), 2: (0.0, 0.0, 0)}
    assert forecasts(spark, [(date(2025, 4, 2), 30), (date(2025, 5, 2), 50)])[1][0] == 40   # new: only its own months


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_beat_last_year_grown(spark, scratch, scale):
    rows = targets.forecast_group_revenue(spark, tables_dir(scale), out_dir=scratch)
    error = rows.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("rule") - F.col("actual")))).first()
    assert error[0] <= 0.8 * error[1]
    assert spark.read.parquet(f"{scratch}/group_forecasts").count() == rows.count()


def test_sales_count_under_the_holder_of_the_day(spark):
    log = spark.createDataFrame([
        (1, datetime(2025, 3, 10, 9), 1, 20, 10), (3, datetime(2025, 3, 10, 9), 1, 30, 20),   # same time: the higher id
        (2, datetime(2025, 3, 10, 8), 1, 40, 15), (4, datetime(2025, 3, 20), 1, None, 30),
        (5, None, 2, 99, 98), (6, datetime(2025, 1, 1), None, 1, 1)],
        "id long, changed_at timestamp_ntz, partner_id long, new_seller_id long, old_seller_id long")
    portfolios = spark.createDataFrame([(1, 77), (2, 50)], "partner_id long, seller_id long")
    lines = spark.createDataFrame([
        (1, date(2025, 3, 9), 15, Decimal(1)), (1, date(2025, 3, 10), 30, Decimal(2)), (1, date(2025, 3, 19), 5, Decimal(4)),
        (1, date(2025, 3, 20), 30, Decimal(8)), (2, date(2025, 3, 1), 50, None), (3, date(2025, 3, 1), 50, Decimal(16)),
        (None, date(2025, 3, 1), 50, Decimal(32))], "partner_id long, day date, seller_id long, net decimal(20,6)")
    got = {tuple(r)[1:] for r in holder_revenue_by_month(lines, log, portfolios).collect()}
    assert got == {(15, 1, 1, 1), (30, 1, 6, 2), (50, 1, 0, 0), (None, 2, 24, 0)}
