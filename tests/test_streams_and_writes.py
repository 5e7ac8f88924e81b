"""Streams equal the batch result across restarts and replays; written tables survive reruns unchanged."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesplan.jobs import facts, masterdata
from salesplan.sources.tables import read_table
from salesplan.streaming.partners import current_partners, start_partner_stream
from salesplan.streaming.sales_fact import start_sales_fact_stream
from tests.helpers import assert_same_rows, spark_rows, tables_dir


def _split(src_file, out_dir, parts, order=None):
    """Write a table as ``parts`` files, optionally reordered, so a stream sees several arrivals."""
    os.makedirs(out_dir, exist_ok=True)
    table = pq.read_table(src_file)
    if order is not None:
        table = table.take(order(table))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_sales_fact_stream_survives_restart_and_late_lines(spark):
    src = tables_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-fact-")
    heads, lines = os.path.join(work, "invoices"), os.path.join(work, "items")
    staging = os.path.join(work, "incoming")
    head_files = _split(os.path.join(src, "invoices.parquet"), os.path.join(staging, "h"), 4)
    line_files = _split(os.path.join(src, "invoice_items.parquet"), os.path.join(staging, "l"), 4)
    os.makedirs(heads)
    os.makedirs(lines)
    state = os.path.join(work, "state")
    t_ops = read_table(spark, src, "operation_types")
    t_products = read_table(spark, src, "products")

    def run():
        q, updater = start_sales_fact_stream(spark, heads, lines, t_ops, t_products, state,
                                             with_daily=True, max_files_per_trigger=1)
        q.awaitTermination()
        return updater

    # Lines arrive before their headers, and the first line file is delivered twice.
    for f in line_files[:2]:
        os.link(f, os.path.join(lines, os.path.basename(f)))
    run()
    for f in head_files[:3]:
        os.link(f, os.path.join(heads, os.path.basename(f)))
    os.link(line_files[0], os.path.join(lines, "again-" + os.path.basename(line_files[0])))
    run()
    for f in head_files[3:]:
        os.link(f, os.path.join(heads, os.path.basename(f)))
    for f in line_files[2:]:
        os.link(f, os.path.join(lines, os.path.basename(f)))
    updater = run()

    want = facts.load_sales_fact(spark, src)
    got = updater.fact(spark).select(*want.columns)
    assert_same_rows(spark_rows(got), spark_rows(want))
    daily_want = (want.groupBy("day", "company_id")
                  .agg(F.sum("net").alias("net"), F.count(F.lit(1)).alias("lines")))
    daily_got = updater.daily(spark)
    assert_same_rows(spark_rows(daily_got), spark_rows(daily_want))


def test_partner_stream_out_of_order_equals_batch(spark):
    src = tables_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-partners-")
    incoming = os.path.join(work, "changes")
    # Files hold the feed in reverse change order, so later changes arrive first.
    files = _split(os.path.join(src, "partner_changes.parquet"), os.path.join(work, "split"), 3,
                   order=lambda t: list(range(t.num_rows - 1, -1, -1)))
    os.makedirs(incoming)
    state = os.path.join(work, "state")
    ops = read_table(spark, src, "operation_types")
    invoices = os.path.join(work, "invoices")
    invoice_files = _split(os.path.join(src, "invoices.parquet"), os.path.join(work, "split-invoices"), 3)
    os.makedirs(invoices)
    for changed, invoiced in zip(files, invoice_files):  # invoices that forbid a delete may come after it
        os.link(changed, os.path.join(incoming, os.path.basename(changed)))
        os.link(invoiced, os.path.join(invoices, os.path.basename(invoiced)))
        q, _ = start_partner_stream(spark, incoming, invoices, ops, state, max_files_per_trigger=1)
        q.awaitTermination()
    want = masterdata.apply_partner_changes(spark, src)
    assert_same_rows(spark_rows(current_partners(spark, state)), spark_rows(want))
    flag = spark.read.parquet(os.path.join(state, "global_flags")).first()
    assert flag == masterdata.derive_global_flag(spark, src).first()
    rejected = spark.read.parquet(os.path.join(state, "rejected_changes")).filter("partner_id is not null")
    refused = masterdata.guard_flex_balance(spark, src).count() + masterdata.guard_deletes(spark, src).count()
    assert rejected.count() == refused
    trail = masterdata.partner_audit_trail(spark, src)
    logged = spark.read.parquet(os.path.join(state, "audit_log")).filter("partner_id is not null")
    assert_same_rows(spark_rows(logged.select(*trail.columns)), spark_rows(trail))


def test_written_tables_are_unchanged_by_reruns(spark):
    src = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="writes-")
    facts.load_sales_fact(spark, src, out_dir=out)
    first = spark_rows(spark.read.parquet(f"{out}/sales_fact").drop("billing_month"))
    facts.load_sales_fact(spark, src, out_dir=out)
    assert spark_rows(spark.read.parquet(f"{out}/sales_fact").drop("billing_month")) == first
    months = {r[0] for r in spark.read.parquet(f"{out}/sales_fact").select("billing_month").distinct().collect()}
    assert len(months) > 1
    # Each month is rebalanced into advisory-sized files, not one file from every task.
    for month in months:
        files = [f for f in os.listdir(f"{out}/sales_fact/billing_month={month}") if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2, (month, files)
    assert spark.read.parquet(f"{out}/sales_fact_quarantine").columns[-1] == "reason"

    masterdata.partner_audit_trail(spark, src, out_dir=out)
    once = spark.read.parquet(f"{out}/audit_log").count()
    masterdata.partner_audit_trail(spark, src, out_dir=out)
    assert spark.read.parquet(f"{out}/audit_log").count() == once

    masterdata.apply_partner_changes(spark, src, out_dir=out)
    p1 = spark_rows(spark.read.parquet(f"{out}/partners"))
    masterdata.apply_partner_changes(spark, src, out_dir=out)
    assert spark_rows(spark.read.parquet(f"{out}/partners")) == p1

    masterdata.close_duplicate_sessions(spark, src, out_dir=out)
    closed = spark.read.parquet(f"{out}/sessions_closed").first()[0]
    assert closed is not None


def test_replayed_batches_and_emptied_buckets(spark):
    """A batch applied twice counts once, and an invoice that stops qualifying leaves the fact and the
    daily totals even when its bucket ends up empty.  The invoice and its lines are made up for the test."""
    from datetime import datetime
    from decimal import Decimal

    from salesplan.sources.tables import schema_of
    from salesplan.streaming.sales_fact import SalesFactUpdater, _tagged

    src = tables_dir("sf0.001")
    ops = read_table(spark, src, "operation_types")
    products = read_table(spark, src, "products")
    version = (ops.filter((F.col("op_code") == 3200) & (F.col("flow_sign") == -1) & (F.col("is_bonus") != "S"))
               .orderBy("op_version_at").first())
    product = products.filter(F.col("leaf_id").isNotNull()).orderBy("product_id").first()
    heads_schema, lines_schema = schema_of("invoices"), schema_of("invoice_items")

    def header(status, changed):
        row = (900000001, 7, 5, 3, 3200, version["op_version_at"], status, datetime(2025, 3, 4, 10, 0),
               changed, Decimal("1.0000"))
        return spark.createDataFrame([row], heads_schema)

    money = (Decimal("10.00"), Decimal("1.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))
    lines = spark.createDataFrame([(900000001, 1, product["product_id"], Decimal("1.000"), *money),
                                   (900000001, 2, product["product_id"], Decimal("2.000"), None, *money[1:])],
                                  lines_schema)

    def batch(head, with_lines):
        parts = [_tagged(head, "h", heads_schema, lines_schema)]
        if with_lines:
            parts.append(_tagged(lines, "l", lines_schema, heads_schema).select(*parts[0].columns))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    state = tempfile.mkdtemp(prefix="stream-replay-")
    updater = SalesFactUpdater(ops, products, state, with_daily=True, buckets=4)
    first = batch(header("A", datetime(2025, 3, 4, 10, 0)), True)
    updater(first, 0)
    updater(first, 0)  # the same batch again, as after a failure before its commit
    assert updater.fact(spark).count() == 2
    day = updater.daily(spark).collect()
    assert len(day) == 1 and day[0]["lines"] == 2
    # Line 1 nets 10 - 1 = 9 times the operation's return sign; line 2 has no gross, so no value.
    assert day[0]["net"] == Decimal(9) * version["return_sign"]

    cancelled = batch(header("C", datetime(2025, 8, 1, 9, 0)), False)
    updater(cancelled, 1)
    updater(cancelled, 1)
    assert updater.fact(spark).count() == 0
    assert updater.daily(spark).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_side_tables_match_sql(spark, scale):
    """Quarantined lines (header missing) and unknown products, as written next to the fact."""
    from salesplan.jobs.reference_sql import shared_sql
    from tests.helpers import duck, duck_rows

    src = tables_dir(scale)
    out = tempfile.mkdtemp(prefix="fact-side-")
    facts.load_sales_fact(spark, src, out_dir=out)
    con = duck(src)
    quarantined = spark.read.parquet(f"{out}/sales_fact_quarantine")
    want = duck_rows(con, "SELECT DISTINCT invoice_id, line_seq FROM invoice_items i WHERE NOT EXISTS "
                          "(SELECT 1 FROM invoices h WHERE h.invoice_id = i.invoice_id)", ["invoice_id", "line_seq"])
    assert spark_rows(quarantined, ["invoice_id", "line_seq"]) == want
    unknown = spark.read.parquet(f"{out}/sales_fact_unknown_products")
    want = duck_rows(con, shared_sql() + "\nSELECT product_id, count(*) AS lines FROM sales_lines l "
                     "WHERE leaf_id IS NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) "
                     "GROUP BY product_id", ["product_id", "lines"])
    assert spark_rows(unknown) == want
