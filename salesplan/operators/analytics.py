"""Revenue reports over sales lines or the base aggregate.

Totals are rolled up from the base aggregate where it carries the needed
keys, so a report scans aggregated rows instead of raw lines.  Ranking uses
per-group windows (months x companies) or a distributed top-k; distinct
counts and quantiles use Spark's sketches (HyperLogLog++, Greenwald-Khanna).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesplan.config import SiteRules
from salesplan.functions.money import SUM_TYPE, net_value, operation_sign, pct_of, share_of_total, sum_money
from salesplan.functions.periods import roll_to_weekday
from salesplan.sources.dims import bounded_broadcast


def monthly_company_revenue(base: DataFrame) -> DataFrame:
    monthly = (base.groupBy(F.trunc("day", "month").alias("month"), "company_id")
               .agg(sum_money(F.col("net")).alias("net"), F.sum("lines").cast("bigint").alias("lines")))
    return monthly.withColumn("share_pct", share_of_total(F.col("net"), "month"))


def _rank_desc_nulls_last(value: str, tie: str, *partition):
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc())
    return F.row_number().over(w).cast("int")


def top_sellers_by_month(base: DataFrame, k: int = 5) -> DataFrame:
    sellers = (base.filter(F.col("seller_id").isNotNull() & (F.col("seller_id") != 0))
               .groupBy(F.trunc("day", "month").alias("month"), "company_id", "seller_id")
               .agg(sum_money(F.col("net")).alias("net")))
    ranked = sellers.withColumn("rank", _rank_desc_nulls_last("net", "seller_id", "month", "company_id"))
    return ranked.filter(F.col("rank") <= k).select("month", "company_id", "rank", "seller_id", "net")


def top_products(lines: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` products by net revenue (NULL sums last, ties by id).

    ``orderBy().limit()`` runs as a distributed top-k: each task keeps its
    best ``k`` and only those reach the final merge.
    """
    per_product = (lines.groupBy("product_id")
                   .agg(sum_money(F.col("net")).alias("net"), F.count(F.lit(1)).alias("lines")))
    top = per_product.orderBy(F.col("net").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn("rank", _rank_desc_nulls_last("net", "product_id"))
    leaves = products.select("product_id", "leaf_id")
    return ranked.join(F.broadcast(leaves.join(top.select("product_id"), "product_id", "left_semi")),
                       "product_id", "left").select("rank", "product_id", "leaf_id", "net", "lines")


def late_invoice_changes(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices changed in a calendar month after their billing month, per billing month and company."""
    late = (invoices.filter(F.col("billed_at").isNotNull()
                            & (F.trunc(F.col("changed_at").cast("date"), "month")
                               > F.trunc(F.col("billed_at").cast("date"), "month")))
            .select("invoice_id", "company_id", F.trunc(F.to_date("billed_at"), "month").alias("month"),
                    "changed_at"))
    per_invoice = lines.groupBy("invoice_id").agg(F.sum("net").alias("_net"))
    return (late.join(per_invoice, "invoice_id", "left")
            .groupBy("month", "company_id")
            .agg(F.count(F.lit(1)).alias("invoices"), sum_money(F.col("_net")).alias("net"),
                 F.max("changed_at").alias("latest_change")))


def approx_active_partners(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (lines.filter(F.col("partner_id").isNotNull())
            .groupBy(F.trunc("day", "month").alias("month"), "company_id")
            .agg(F.approx_count_distinct("partner_id", rsd).cast("double").alias("partners")))


def approx_line_value_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.col("net").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (lines.filter(F.col("net").isNotNull()).groupBy("company_id").agg(q.alias("_q"))
            .select("company_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def weekday_rolled_days(invoices: DataFrame, source_year: int, target_year: int) -> DataFrame:
    from datetime import date

    from salesplan.functions.periods import day_range_filter
    days = (invoices.filter(day_range_filter(F.col("billed_at"), date(source_year, 1, 1), date(source_year, 12, 31)))
            .select(F.to_date("billed_at").alias("source_day")).distinct())
    return days.select("source_day", roll_to_weekday(F.col("source_day"), target_year).alias("target_day"))


def group_subtree_revenue(lines: DataFrame, closure: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Net revenue and line count of every group including all its descendants.

    Lines are first summed per leaf, so the closure join multiplies only one
    row per leaf and ancestor.
    """
    per_leaf = (lines.filter(F.col("leaf_id").isNotNull()).groupBy("leaf_id")
                .agg(F.sum("net").alias("_net"), F.count(F.lit(1)).alias("_lines")))
    per_group = (per_leaf.join(closure, "leaf_id", "inner").groupBy("group_id")
                 .agg(F.sum("_net").cast(SUM_TYPE).alias("net"), F.sum("_lines").alias("lines")))
    return (product_groups.select("group_id").join(per_group, "group_id", "left")
            .select("group_id", "net", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")))


def return_and_bonus_share(invoices: DataFrame, items: DataFrame, op_types: DataFrame,
                           rules: SiteRules = SiteRules()) -> DataFrame:
    """Per billing month and company: value given away in bonus lines and taken back by returns,
    as percentages of gross sales.

    Lines of authorised, billed invoices are classed by their exact
    operation-type version: *sales* (a sale code, outgoing), *bonus* (an
    outgoing version flagged as bonus, any code) and *returns* (a version
    with return sign -1, any code).  A line's value is
    ``(gross - discount - rebate + subst_tax + excise_tax) x item_factor``
    before any sign; a NULL term makes it NULL and sums skip it.
    ``gross_sales`` sums sales lines that are neither bonus nor returns
    (NULL when there are none); bonus and returned values are 0 when a month
    has no such lines; ``net`` is the usual net revenue of the sales lines.  One scan of the
    headers and lines, a broadcast of the (size-checked) operation versions,
    one shuffle for the line join and one partially aggregated roll-up.
    """
    outgoing = F.col("flow_sign") == F.lit(rules.outgoing_flow_sign)
    versions = (op_types.dropDuplicates(["op_code", "op_version_at"])
                .select("op_code", "op_version_at",
                        (F.col("op_code").isin(list(rules.sale_op_codes)) & outgoing).alias("is_sale"),
                        (outgoing & (F.col("is_bonus") == "S")).alias("is_bonus_line"),
                        (F.col("return_sign") == -1).alias("is_return"),
                        operation_sign(F.col("is_bonus"), F.col("return_sign")).alias("line_sign"))
                .filter(F.col("is_sale") | F.col("is_bonus_line") | F.col("is_return")))
    heads = (invoices.filter((F.col("einvoice_status") == F.lit(rules.authorised_status))
                             & F.col("billed_at").isNotNull())
             .join(bounded_broadcast(versions), ["op_code", "op_version_at"], "inner")
             .select("invoice_id", "company_id", F.trunc(F.to_date("billed_at"), "month").alias("month"),
                     "item_factor", "is_sale", "is_bonus_line", "is_return", "line_sign"))
    lines = (items.select("invoice_id", "line_seq", "gross", "discount", "rebate", "subst_tax", "excise_tax")
             .join(heads, "invoice_id", "inner")
             .dropDuplicates(["invoice_id", "line_seq"]))
    value = net_value(F.col("gross"), F.col("discount"), F.col("rebate"), F.col("subst_tax"),
                      F.col("excise_tax"), F.col("item_factor"), F.lit(1))
    plain_sale = F.col("is_sale") & ~F.col("is_bonus_line") & ~F.col("is_return")
    zero = F.lit(0).cast(SUM_TYPE)
    sums = (lines.withColumn("_v", value)
            .groupBy("month", "company_id")
            .agg(sum_money(F.when(plain_sale, F.col("_v"))).alias("gross_sales"),
                 F.coalesce(sum_money(F.when(F.col("is_bonus_line"), F.col("_v"))), zero).alias("bonus_value"),
                 F.coalesce(sum_money(F.when(F.col("is_return"), F.col("_v"))), zero).alias("returns_value"),
                 sum_money(F.when(F.col("is_sale"), F.col("_v") * F.col("line_sign").cast("decimal(10,0)")))
                 .alias("net")))
    return sums.select("month", "company_id", "gross_sales", "bonus_value", "returns_value", "net",
                       pct_of(F.col("bonus_value"), F.col("gross_sales")).alias("bonus_share_pct"),
                       pct_of(F.col("returns_value"), F.col("gross_sales")).alias("return_share_pct"))
