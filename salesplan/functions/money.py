"""Money expressions: net line value, shares of a total and growth.

All money stays decimal so that sums are exact; ratios that are reported as
percentages are returned as doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,6)"
AMOUNT_TYPE = "decimal(20,6)"


def operation_sign(is_bonus, return_sign) -> Column:
    """Multiplier an operation version puts on its lines: 0 for a bonus, else the return sign."""
    return F.when(is_bonus == F.lit("S"), F.lit(0)).otherwise(return_sign).cast("int")


def net_value(gross, discount, rebate, subst_tax, excise_tax, item_factor, sign) -> Column:
    """Net value of an invoice line.

    ``(gross - discount - rebate + subst_tax + excise_tax) x item_factor x sign``
    where ``sign`` is :func:`operation_sign` (bonus lines stay, as zeros).
    Any NULL term makes the line NULL, so sums skip it.  The result is exact
    to six places: cents times a four-place factor.
    """
    base = (gross - discount - rebate + subst_tax + excise_tax) * item_factor
    return (base * sign.cast("decimal(10,0)")).cast(AMOUNT_TYPE)


def sum_money(col) -> Column:
    """Exact decimal sum; NULL when every value is NULL."""
    return F.sum(col).cast(SUM_TYPE)


def pct_of(value, total) -> Column:
    """``100 x value / total`` as a double; NULL when the total is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * value.cast("double"), F.nullif(total.cast("double"), F.lit(0.0)))


def share_of_total(value: Column, *partition_by) -> Column:
    """Percentage of ``value`` in the sum of ``value`` over a window partition."""
    total = F.sum(value).over(Window.partitionBy(*partition_by))
    return pct_of(value, total)


def grown(baseline, growth_pct, default_pct: Decimal = Decimal(10)) -> Column:
    """``baseline x (1 + coalesce(growth, default) / 100)``, rounded half away from zero to 6 places."""
    g = F.coalesce(growth_pct.cast("decimal(17,10)"), F.lit(default_pct).cast("decimal(17,10)"))
    factor = (F.lit(100).cast("decimal(3,0)") + g)
    return F.round(baseline.cast(AMOUNT_TYPE) * factor / F.lit(100).cast("decimal(3,0)"), 6)
