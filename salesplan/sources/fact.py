"""The conformed sales fact and the shared daily base aggregate.

A *sales line* is a line of an invoice that

* has a sale operation code (3200) and e-invoice status exactly ``'A'``,
* has a billing time, and
* points to an operation-type version (same code, exact version time) whose
  flow sign is -1 (outgoing).

Its net value is :func:`salesplan.functions.money.net_value`.  Lines
delivered twice (same invoice and line number) count once.  Every revenue
figure of the planning jobs is a sum of these lines, usually rolled up from
the base aggregate :func:`daily_leaf_sales`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.config import PlanningRun, SiteRules
from salesplan.functions.money import net_value, operation_sign, sum_money
from salesplan.functions.periods import day_range_filter
from salesplan.sources.dims import bounded_broadcast
from salesplan.sources.tables import Tables

FACT_COLUMNS = [
    "invoice_id", "line_seq", "company_id", "seller_id", "partner_id", "product_id", "leaf_id", "day", "net",
]

# The fact as :func:`write_partitioned_by_month` stores it.
STORED_FACT_SCHEMA = (
    "invoice_id bigint, line_seq bigint, company_id bigint, seller_id bigint, partner_id bigint, "
    "product_id bigint, leaf_id bigint, day date, net decimal(20,6), billing_month string"
)


def qualifying_invoices(invoices: DataFrame, op_types: DataFrame, rules: SiteRules = SiteRules(),
                        start: date | None = None, end: date | None = None) -> DataFrame:
    """Invoice headers that carry sales lines, with the operation's line sign.

    The status, code and date filters reach the Parquet scan; the versioned
    operation type is an exact two-column equi-join against a (small,
    size-checked) broadcast of the outgoing versions.
    """
    inv = invoices.filter(
        F.col("op_code").isin(list(rules.sale_op_codes))
        & (F.col("einvoice_status") == F.lit(rules.authorised_status))
        & F.col("billed_at").isNotNull()
    )
    if start is not None or end is not None:
        inv = inv.filter(day_range_filter(F.col("billed_at"), start or date(1, 1, 1), end or date(9999, 12, 30)))
    ops = (op_types
           .filter((F.col("flow_sign") == F.lit(rules.outgoing_flow_sign))
                   & F.col("op_code").isin(list(rules.sale_op_codes)))
           .select("op_code", "op_version_at",
                   operation_sign(F.col("is_bonus"), F.col("return_sign")).alias("line_sign"))
           .dropDuplicates(["op_code", "op_version_at"]))
    return inv.join(bounded_broadcast(ops), ["op_code", "op_version_at"], "inner")


def sales_lines(invoices: DataFrame, items: DataFrame, op_types: DataFrame, products: DataFrame | None = None,
                rules: SiteRules = SiteRules(), start: date | None = None, end: date | None = None) -> DataFrame:
    """One row per distinct qualifying ``(invoice_id, line_seq)`` with its net value.

    ``start``/``end`` restrict billing days (inclusive).  With ``products``
    the product's ``leaf_id`` is attached (left join: unknown products keep
    their lines, with a NULL leaf).
    """
    inv = qualifying_invoices(invoices, op_types, rules, start, end).select(
        "invoice_id", "company_id", "seller_id", "partner_id",
        F.to_date("billed_at").alias("day"), "item_factor", "line_sign",
    )
    lines = (items
             .select("invoice_id", "line_seq", "product_id", "gross", "discount", "rebate",
                     "subst_tax", "excise_tax")
             .join(inv, "invoice_id", "inner")
             # Redelivered lines are exact copies: keep one per key.  The join
             # already clusters rows by invoice_id, so this needs no new shuffle,
             # and all carried columns are fixed-width, so it is a hash aggregate.
             .dropDuplicates(["invoice_id", "line_seq"]))
    if products is not None:
        leaves = bounded_broadcast(products.select("product_id", "leaf_id"))
        lines = lines.join(leaves, "product_id", "left")
    else:
        lines = lines.withColumn("leaf_id", F.lit(None).cast("bigint"))
    net = net_value(F.col("gross"), F.col("discount"), F.col("rebate"), F.col("subst_tax"),
                    F.col("excise_tax"), F.col("item_factor"), F.col("line_sign"))
    return lines.select(*[c for c in FACT_COLUMNS if c != "net"], net.alias("net"))


def daily_leaf_sales(lines: DataFrame) -> DataFrame:
    """The base aggregate: net revenue per company, seller, leaf group and day.

    NULL seller and NULL leaf form their own rows.  ``lines`` counts distinct
    lines (the input is already one row per line).  Every plan and report
    figure is a roll-up of this table, so it is computed once per run.
    """
    return (lines.groupBy("company_id", "seller_id", "leaf_id", "day")
            .agg(sum_money(F.col("net")).alias("net"), F.count(F.lit(1)).alias("lines")))


@dataclass
class FactLoad:
    """Result of loading the sales fact: the fact and the rows set aside."""

    fact: DataFrame
    quarantine: DataFrame       # lines whose invoice header is missing, with a reason
    products: DataFrame         # the product dimension the fact was resolved against

    @property
    def unknown_products(self) -> DataFrame:
        """Product ids of fact lines missing from products, with line counts."""
        return unknown_products(self.fact, self.products)


def unknown_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids of fact lines that the product dimension does not know, with their line counts."""
    return (fact.filter(F.col("leaf_id").isNull())
            .join(products.select("product_id"), "product_id", "left_anti")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")))


def load_sales_fact(invoices: DataFrame, items: DataFrame, op_types: DataFrame, products: DataFrame,
                    rules: SiteRules = SiteRules()) -> FactLoad:
    """Validate and deduplicate the raw lines into the conformed sales fact.

    Quarantined lines are found by an anti-join on the invoice id first and
    deduplicated after it: the anti-join already clusters them by invoice, so
    the deduplication adds no second shuffle of the line table.
    """
    fact = sales_lines(invoices, items, op_types, products, rules)
    quarantine = (items.join(invoices.select("invoice_id"), "invoice_id", "left_anti")
                  .dropDuplicates(["invoice_id", "line_seq"])
                  .withColumn("reason", F.concat(F.lit("invoice "), F.col("invoice_id").cast("string"),
                                                 F.lit(" not found"))))
    return FactLoad(fact, quarantine, products)


def with_billing_month(df: DataFrame) -> DataFrame:
    return df.withColumn("billing_month", F.date_format("day", "yyyy-MM"))


def write_partitioned_by_month(df: DataFrame, path: str) -> None:
    """Write a day-keyed table partitioned by billing month.

    The whole table is replaced, so a rerun on the same input leaves the same
    content.  Readers of a month range prune to its partitions.  The
    ``rebalance`` hint shuffles rows by month and lets adaptive execution
    split each month into tasks of the advisory size, so a month becomes a
    handful of evenly sized files instead of one small file from every task
    of the previous stage (tasks x months files), and a busy month is not
    written by a single task.
    """
    (with_billing_month(df)
     .hint("rebalance", "billing_month")
     .write.mode("overwrite").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("billing_month").parquet(path))


def read_fact(spark, fact_path: str, start: date | None = None, end: date | None = None,
              with_products: bool = True) -> DataFrame:
    """Sales lines from a stored fact (see :func:`write_fact_load`), limited to billing days ``[start, end]``.

    The same rows :func:`sales_lines` computes from the raw tables, but a
    date range prunes whole billing-month folders before any file is opened,
    and the line table (the largest, and undated) is not read at all.
    Without ``with_products`` the leaf is left NULL, as :func:`sales_lines` does.
    """
    df = spark.read.schema(STORED_FACT_SCHEMA).parquet(fact_path)
    if start is not None:
        df = df.filter((F.col("billing_month") >= F.lit(start.strftime("%Y-%m"))) & (F.col("day") >= F.lit(start)))
    if end is not None:
        df = df.filter((F.col("billing_month") <= F.lit(end.strftime("%Y-%m"))) & (F.col("day") <= F.lit(end)))
    if not with_products:
        df = df.withColumn("leaf_id", F.lit(None).cast("bigint"))
    return df.select(*FACT_COLUMNS)


def run_lines(t: Tables, run: PlanningRun, start: date | None = None, end: date | None = None,
              with_products: bool = True) -> DataFrame:
    """Sales lines billed in ``[start, end]``: from the run's stored fact when it names one, else
    from the raw headers and lines."""
    if run.fact_path:
        return read_fact(t.spark, run.fact_path, start, end, with_products)
    return sales_lines(t.invoices, t.invoice_items, t.operation_types,
                       t.products if with_products else None, run.rules, start, end)


def write_fact_load(load: FactLoad, out_dir: str) -> None:
    """Write the fact (partitioned by billing month) and the two side tables.

    The unknown-product report is read off the written fact, so the lines are
    not joined a second time for it.
    """
    write_partitioned_by_month(load.fact, f"{out_dir}/sales_fact")
    load.quarantine.write.mode("overwrite").parquet(f"{out_dir}/sales_fact_quarantine")
    stored = load.fact.sparkSession.read.schema(STORED_FACT_SCHEMA).parquet(f"{out_dir}/sales_fact")
    (unknown_products(stored.filter(F.col("leaf_id").isNull()), load.products)
     .write.mode("overwrite").parquet(f"{out_dir}/sales_fact_unknown_products"))
