"""Reports against targets: tiers, attainment, product-group share and growth.

Tier attainment evaluates every company, every tier and every mode at once
instead of one query per tier; the "current tier" search becomes a window
over the handful of tiers per company.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesplan.config import SiteRules
from salesplan.functions.money import SUM_TYPE, pct_of, sum_money
from salesplan.plans.common import first_row_per, in_days, mapped_sales
from salesplan.sources.dims import bounded_broadcast



def _zero():
    return F.lit(0).cast(SUM_TYPE)


def plan_tiers(plans: DataFrame, plan_groups: DataFrame, start: date, end: date) -> DataFrame:
    """Active plans effective in ``[start, end]`` that have groups, numbered 1..n by plan id.

    The plans of one range are a handful of rows, so the global numbering
    window is over that small set only.
    """
    eligible = (plans.filter((F.col("is_active") == "S")
                             & F.col("effective_date").between(F.lit(start), F.lit(end)))
                .select("plan_id").distinct()
                .join(plan_groups.select("plan_id").distinct(), "plan_id", "left_semi"))
    tier = F.row_number().over(Window.orderBy("plan_id")).cast("int")
    return eligible.select(tier.alias("tier"), "plan_id")


def tier_group_lookup(tiers: DataFrame, mapping: DataFrame, product_groups: DataFrame) -> DataFrame:
    """For every group and tier 1..n+1 plus a NULL tier: the plan group it counts under.

    NULL tier gives 0; tier n+1 (no such tier) gives NULL; otherwise the
    nearest listed group of that tier's plan, or NULL.
    """
    n = tiers.agg(F.coalesce(F.max("tier"), F.lit(0)).alias("_n"))
    extra = n.select((F.col("_n") + 1).cast("int").alias("tier"), F.lit(None).cast("bigint").alias("plan_id"))
    null_tier = n.select(F.lit(None).cast("int").alias("tier"), F.lit(None).cast("bigint").alias("plan_id"))
    all_tiers = tiers.unionByName(extra).unionByName(null_tier)
    leaves = product_groups.select(F.col("group_id").alias("leaf_id")).distinct()
    # Every group is paired with the few tiers (n + 2 rows, broadcast): the
    # output itself is groups x tiers.
    grid = leaves.crossJoin(bounded_broadcast(all_tiers))
    looked = grid.join(mapping.select("plan_id", "leaf_id", F.col("group_id").alias("_g")),
                       ["plan_id", "leaf_id"], "left")
    group = (F.when(F.col("tier").isNull(), F.lit(0).cast("bigint"))
             .when(F.col("plan_id").isNull(), F.lit(None).cast("bigint"))
             .otherwise(F.col("_g")))
    return looked.select("tier", "leaf_id", group.alias("group_id"))


def tier_attainment(base: DataFrame, mapping: DataFrame, tiers: DataFrame, plan_groups: DataFrame,
                    companies: DataFrame, start: date, end: date) -> DataFrame:
    """Per company and tier: actual revenue in the tier plan's groups, the plan's summed target and the gap.

    Targets are the whole plan's (not per company) and tiers do not
    accumulate.  A missing side counts as 0.
    """
    tier_map = mapping.join(tiers, "plan_id", "inner")
    actual = (mapped_sales(in_days(base, start, end), tier_map)
              .groupBy("company_id", "tier").agg(sum_money(F.col("net")).alias("_actual")))
    target = (plan_groups.join(tiers, "plan_id", "inner")
              .groupBy("tier").agg(sum_money(F.col("target")).alias("_target")))
    grid = companies.select("company_id").distinct().crossJoin(bounded_broadcast(tiers))
    rows = (grid.join(actual, ["company_id", "tier"], "left").join(target, "tier", "left")
            .select("company_id", "tier", "plan_id",
                    F.coalesce(F.col("_actual"), _zero()).alias("actual"),
                    F.coalesce(F.col("_target"), _zero()).alias("target")))
    return rows.withColumn("gap", (F.col("target") - F.col("actual")).cast(SUM_TYPE))


def current_tier(attainment: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: the first tier not yet met, with its target and the actual revenue.

    A sentinel tier n+1 with zeros is appended.  The search stops at the first
    tier whose gap is positive or whose actual and target are both 0.  A
    positive gap reports that tier; zeros at tier k > 1 report tier k with the
    figures of tier k-1; zeros at tier 1 (no tiers at all) report NULLs.
    """
    per_company = companies.select("company_id").distinct()
    n = attainment.groupBy("company_id").agg(F.max("tier").alias("_n"))
    sentinel = (per_company.join(n, "company_id", "left")
                .select("company_id", (F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("int").alias("tier"),
                        _zero().alias("actual"), _zero().alias("target"), _zero().alias("gap")))
    rows = attainment.select("company_id", "tier", "actual", "target", "gap").unionByName(sentinel)
    w = Window.partitionBy("company_id").orderBy("tier")
    rows = rows.select("*", F.lag("actual").over(w).alias("_prev_actual"),
                       F.lag("target").over(w).alias("_prev_target"))
    stops = rows.filter((F.col("gap") > 0) | ((F.col("actual") == 0) & (F.col("target") == 0)))
    first = (stops.groupBy("company_id")
             .agg(F.min(F.struct("tier", "gap", "actual", "target", "_prev_actual", "_prev_target")).alias("_k")))
    k = F.col("_k")
    positive = k["gap"] > 0
    at_one = k["tier"] == 1
    return first.select(
        "company_id",
        F.when(positive, k["tier"]).when(at_one, F.lit(None)).otherwise(k["tier"]).cast("int").alias("tier"),
        F.when(positive, k["target"]).when(at_one, F.lit(None)).otherwise(k["_prev_target"])
        .cast(SUM_TYPE).alias("target"),
        F.when(positive, k["actual"]).when(at_one, F.lit(None)).otherwise(k["_prev_actual"])
        .cast(SUM_TYPE).alias("actual"),
    )


def product_group_share(invoices: DataFrame, items: DataFrame, products: DataFrame, product_groups: DataFrame,
                        start: date, end: date, period_label: str, rules: SiteRules = SiteRules()) -> DataFrame:
    """Each leaf group's share of gross sales over ``[start, end]``, to 4 places.

    Gross value of sale-code, authorised lines of known products (no
    operation-type check); zero rows are added for active analytic groups
    outside the special-purpose trees.  One row per group with its name, its
    parent's name and a period label.
    """
    from salesplan.functions.periods import day_range_filter
    inv = (invoices.filter(F.col("op_code").isin(list(rules.sale_op_codes))
                           & (F.col("einvoice_status") == rules.authorised_status)
                           & day_range_filter(F.col("billed_at"), start, end))
           .select("invoice_id"))
    lines = (items.select("invoice_id", "line_seq", "product_id", "gross").join(inv, "invoice_id", "inner")
             .dropDuplicates(["invoice_id", "line_seq"])
             .join(bounded_broadcast(products.select("product_id", "leaf_id")), "product_id", "inner"))
    per_leaf = lines.groupBy(F.col("leaf_id").alias("group_id")).agg(F.sum("gross").alias("_gross"))
    total = per_leaf.agg(F.sum("_gross").alias("_total"))
    shares = (per_leaf.crossJoin(F.broadcast(total))
              .select("group_id", F.round(F.lit(100).cast("decimal(3,0)") * F.col("_gross")
                                          / F.nullif(F.col("_total"), F.lit(0)), 4).alias("share_pct")))
    parent_text = F.col("parent_id").cast("string")
    special = F.lit(False)
    for prefix in rules.share_excluded_parent_prefixes:
        special = special | parent_text.startswith(prefix)
    zeros = (product_groups.filter((F.col("is_analytic") == "S") & (F.col("is_active") == "S")
                                   & ~F.col("group_id").isin(list(rules.share_excluded_groups))
                                   & F.col("parent_id").isNotNull() & ~special)
             .select("group_id", F.lit(0).cast("decimal(38,4)").alias("share_pct")))
    combined = (shares.unionByName(zeros).groupBy("group_id")
                .agg(F.sum("share_pct").cast("decimal(38,4)").alias("share_pct")))
    names = product_groups.select("group_id", F.col("name").alias("group_name"), "parent_id")
    parents = product_groups.select(F.col("group_id").alias("parent_id"), F.col("name").alias("parent_name"))
    return (combined.join(names, "group_id", "left").join(parents, "parent_id", "left")
            .select("group_id", "group_name", "parent_name", "share_pct", F.lit(period_label).alias("period")))


def _listed(plan_groups: DataFrame, plan_ids: DataFrame) -> DataFrame:
    return plan_groups.join(plan_ids, "plan_id", "left_semi")


def group_target_attainment(base: DataFrame, mapping: DataFrame, plan_groups: DataFrame, plan_ids: DataFrame,
                            start: date, end: date) -> DataFrame:
    """Per listed plan group: summed target, actual revenue over ``[start, end]`` and the gap."""
    listed = _listed(plan_groups, plan_ids)
    target = listed.groupBy("plan_id", "group_id").agg(sum_money(F.col("target")).alias("target"))
    actual = (mapped_sales(in_days(base, start, end), mapping.join(plan_ids, "plan_id", "left_semi"))
              .groupBy("plan_id", "group_id").agg(sum_money(F.col("net")).alias("_actual")))
    return (target.join(actual, ["plan_id", "group_id"], "left")
            .select("plan_id", "group_id", "target", F.coalesce(F.col("_actual"), _zero()).alias("actual"))
            .withColumn("gap", (F.col("target") - F.col("actual")).cast(SUM_TYPE)))


def group_yoy_growth(base_py: DataFrame, base_cy: DataFrame, mapping: DataFrame, plan_groups: DataFrame,
                     plan_ids: DataFrame) -> DataFrame:
    """Per listed plan group: revenue a year earlier and now in the plan month, and realised growth."""
    listed = _listed(plan_groups, plan_ids)
    m = mapping.join(plan_ids, "plan_id", "left_semi")
    py = mapped_sales(base_py, m).groupBy("plan_id", "group_id").agg(sum_money(F.col("net")).alias("_py"))
    cy = mapped_sales(base_cy, m).groupBy("plan_id", "group_id").agg(sum_money(F.col("net")).alias("_cy"))
    planned = first_row_per(listed, ["plan_id", "group_id"], "group_seq", ["growth_pct"])
    out = (planned.join(py, ["plan_id", "group_id"], "left").join(cy, ["plan_id", "group_id"], "left")
           .select("plan_id", "group_id", F.coalesce(F.col("_py"), _zero()).alias("py_net"),
                   F.coalesce(F.col("_cy"), _zero()).alias("cy_net"),
                   F.col("growth_pct").alias("planned_growth_pct")))
    growth = pct_of(F.col("cy_net") - F.col("py_net"), F.col("py_net"))
    return out.select("plan_id", "group_id", "py_net", "cy_net", growth.alias("growth_pct"), "planned_growth_pct")


def seller_target_attainment(base: DataFrame, mapping: DataFrame, roster: DataFrame, seller_targets: DataFrame,
                             plan_ids: DataFrame, start: date, end: date) -> DataFrame:
    """Per roster seller: allocated target, actual revenue over ``[start, end]`` in plan groups, attainment."""
    sellers = roster.join(plan_ids, "plan_id", "left_semi").select("plan_id", "seller_id").distinct()
    target = seller_targets.groupBy("plan_id", "seller_id").agg(F.sum("target").alias("target"))
    actual = (mapped_sales(in_days(base, start, end), mapping.join(plan_ids, "plan_id", "left_semi"))
              .groupBy("plan_id", "seller_id").agg(sum_money(F.col("net")).alias("_actual")))
    out = (sellers.join(target, ["plan_id", "seller_id"], "left").join(actual, ["plan_id", "seller_id"], "left")
           .select("plan_id", "seller_id", F.col("target").cast("double").alias("target"),
                   F.coalesce(F.col("_actual"), _zero()).alias("actual")))
    return out.withColumn("attainment_pct", pct_of(F.col("actual"), F.col("target")))



def company_target_attainment(company_targets: DataFrame, base: DataFrame, mapping: DataFrame,
                              start: date, end: date) -> DataFrame:
    """Per listed company element: its company target, the company's actual revenue in the plan's
    groups over ``[start, end]``, the gap and the attainment.

    ``company_targets`` has ``plan_id``, ``company_seq``, ``company_id`` and
    ``target``; a company listed twice in a plan gets its actual on both rows.
    """
    listed = company_targets.select("plan_id", "company_id").distinct()
    actual = (mapped_sales(in_days(base, start, end), mapping)
              .join(listed, ["plan_id", "company_id"], "left_semi")
              .groupBy("plan_id", "company_id").agg(sum_money(F.col("net")).alias("_actual")))
    out = (company_targets.join(actual, ["plan_id", "company_id"], "left")
           .select("plan_id", "company_seq", "company_id", F.col("target").cast("double").alias("target"),
                   F.coalesce(F.col("_actual"), _zero()).alias("actual")))
    return out.select("*", (F.col("target") - F.col("actual").cast("double")).alias("gap"),
                      pct_of(F.col("actual"), F.col("target")).alias("attainment_pct"))


def seller_daily_attainment(seller_days: DataFrame, base: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per plan, roster seller and target day: the summed daily target, the seller's actual revenue
    that day in the plan's groups, and the attainment.

    ``seller_days`` are the seller daily targets (``plan_id``, ``seller_id``,
    ``day``, ``target``); every target row of a seller landing on the same
    day (several groups, a weekend rolled onto Monday) adds up.
    """
    target = seller_days.groupBy("plan_id", "seller_id", "day").agg(F.sum("target").alias("target"))
    actual = (mapped_sales(base, mapping)
              .join(target.select("plan_id", "seller_id", "day"), ["plan_id", "seller_id", "day"], "left_semi")
              .groupBy("plan_id", "seller_id", "day").agg(sum_money(F.col("net")).alias("_actual")))
    out = (target.join(actual, ["plan_id", "seller_id", "day"], "left")
           .select("plan_id", "seller_id", "day", "target", F.coalesce(F.col("_actual"), _zero()).alias("actual")))
    return out.withColumn("attainment_pct", pct_of(F.col("actual"), F.col("target")))


def _plan_source_months(plans: DataFrame) -> DataFrame:
    """Each dated plan with the first day of the same month a year before its effective month."""
    return (plans.filter(F.col("effective_date").isNotNull())
            .select("plan_id", F.add_months(F.trunc("effective_date", "month"), -12).alias("month")))


def _monthly_leaf_sales(base: DataFrame, plans: DataFrame) -> DataFrame:
    """Net revenue and lines per plan and leaf (NULL for unknown products) in the plan's source month.

    The base is first rolled up to (month, leaf), a few thousand rows a month,
    and only then paired with the plans of that month (a broadcast of the
    dated plans, size-checked), so many plans never multiply raw rows.
    """
    monthly = (base.groupBy(F.trunc("day", "month").alias("month"), "leaf_id")
               .agg(sum_money(F.col("net")).alias("net"), F.sum("lines").cast("bigint").alias("lines")))
    return monthly.join(bounded_broadcast(_plan_source_months(plans)), "month", "inner")


def plan_coverage(base: DataFrame, mapping: DataFrame, plans: DataFrame) -> DataFrame:
    """Per dated plan: last year's same-month revenue, the part its groups cover, and the part none does.

    A sale counts as covered when its product's group has a listed group at
    or above it (the mapping the targets use); the rest, including products of
    unknown group, is revenue no target of the plan accounts for.
    """
    per_leaf = _monthly_leaf_sales(base, plans)
    covered = per_leaf.join(mapping.select("plan_id", "leaf_id", F.lit(True).alias("_covered")),
                            ["plan_id", "leaf_id"], "left")
    totals = covered.groupBy("plan_id").agg(
        sum_money(F.col("net")).alias("_total"),
        sum_money(F.when(F.col("_covered"), F.col("net"))).alias("_covered_net"),
        sum_money(F.when(F.col("_covered").isNull(), F.col("net"))).alias("_uncovered_net"),
        F.sum(F.when(F.col("_covered").isNull(), F.col("lines"))).cast("bigint").alias("_uncovered_lines"))
    dated = _plan_source_months(plans)
    return (dated.join(totals, "plan_id", "left")
            .select("plan_id", F.col("month").alias("source_month"),
                    F.coalesce(F.col("_total"), _zero()).alias("total_net"),
                    F.coalesce(F.col("_covered_net"), _zero()).alias("covered_net"),
                    F.coalesce(F.col("_uncovered_net"), _zero()).alias("uncovered_net"),
                    F.coalesce(F.col("_uncovered_lines"), F.lit(0).cast("bigint")).alias("uncovered_lines"))
            .withColumn("coverage_pct", pct_of(F.col("covered_net"), F.col("total_net"))))


def plan_uncovered_leaves(base: DataFrame, mapping: DataFrame, plans: DataFrame) -> DataFrame:
    """Per dated plan: the product groups (NULL for unknown products) that sold in the plan's source
    month but fall under none of its listed groups, with their revenue and lines."""
    per_leaf = _monthly_leaf_sales(base, plans)
    return (per_leaf.join(mapping.select("plan_id", "leaf_id"), ["plan_id", "leaf_id"], "left_anti")
            .select("plan_id", F.col("month").alias("source_month"), "leaf_id", "net", "lines"))


def group_monthly_history(base: DataFrame, mapping: DataFrame, plan_groups: DataFrame, plan_ids: DataFrame,
                          months: int, plan_month: date) -> DataFrame:
    """Per listed group of the selected plans and each of the ``months`` months before ``plan_month``:
    net revenue in the group (nearest listed group, as the targets count it), 0 for a month without sales.

    Each listed group gets its ``months`` month starts by exploding a date
    sequence, so quiet months show as 0 without any join to a calendar.
    """
    from salesplan.functions.periods import month_window
    first = month_window(plan_month, months)[0]
    last = month_window(plan_month, 1)[1]
    listed = _listed(plan_groups, plan_ids).select("plan_id", "group_id").distinct()
    sales = (mapped_sales(in_days(base, first, last), mapping.join(plan_ids, "plan_id", "left_semi"))
             .groupBy("plan_id", "group_id", F.trunc("day", "month").alias("month"))
             .agg(sum_money(F.col("net")).alias("_net")))
    last_start = month_window(plan_month, 1)[0]
    grid = listed.select("plan_id", "group_id", F.explode(
        F.sequence(F.lit(first), F.lit(last_start), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (grid.join(sales, ["plan_id", "group_id", "month"], "left")
            .select("plan_id", "group_id", "month", F.coalesce(F.col("_net"), _zero()).alias("net")))
