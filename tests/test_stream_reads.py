"""How often a stream reads a micro-batch and computes its rows, and what it makes of odd ones."""

from datetime import date, datetime
from decimal import Decimal

from salesplan.sources.tables import schema_of
from salesplan.streaming import sales_fact
from salesplan.streaming.deletes import FEEDS, PartnerDeletes
from tests.helpers import spark_rows

SOLD = datetime(2025, 3, 4, 10, 0)


def counted(spark, rows, schema):
    """The rows as a DataFrame, and a counter of how often one of them was computed."""
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(read), schema), reads


def sales_batch(spark, headers, lines):
    """A micro-batch of invoices and lines made up for the tests, with the counter of its reads."""
    header, line = schema_of("invoices"), schema_of("invoice_items")
    heads = [(i, company, None, None, 3200, SOLD, "A", SOLD, SOLD, Decimal(1)) for i, company in headers]
    money = [Decimal(0)] * 4
    items = [(i, seq, 1, Decimal(1), gross and Decimal(gross), *money) for i, seq, gross in lines]
    tagged = [sales_fact._tagged(spark.createDataFrame(heads, header), "h", header, line),
              sales_fact._tagged(spark.createDataFrame(items, line), "l", line, header)]
    both = tagged[0].unionByName(tagged[1])
    return counted(spark, both.collect(), both.schema)


def sales_updater(spark, state, **options):
    ops = spark.createDataFrame([(3200, SOLD, "sale", "N", 1, -1, "S")], schema_of("operation_types"))
    products = spark.createDataFrame([(1, 11, "made up", "S")], schema_of("products"))
    return sales_fact.SalesFactUpdater(ops, products, state, buckets=4, **options)


def test_daily_revenue_takes_the_fact_rows_that_were_stored(spark, scratch, monkeypatch):
    levels, delta, persisted = [], sales_fact.daily_delta, len(spark.sparkContext._jsc.getPersistentRDDs())

    def seen(before, after):
        levels.append(after.storageLevel)
        return delta(before, after)

    monkeypatch.setattr(sales_fact, "daily_delta", seen)
    updater = sales_updater(spark, scratch, with_daily=True)
    # Invoice 1 has a repeated line and one without a value, invoice 3 no header, line 5 no invoice.
    batch, _ = sales_batch(spark, [(1, 7), (2, 7)], [(1, 1, 10), (1, 1, 10), (1, 2, None), (2, 1, 5), (3, 1, 9), (None, 5, 1)])
    updater(batch, 0)
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)]
    assert spark_rows(updater.daily(spark)) == [(date(2025, 3, 4), 7, 15.0, 3)]

    updater(sales_batch(spark, [(3, 8)], [(1, 3, 2)])[0], 1)
    updater(batch.limit(0), 2)
    assert spark_rows(updater.daily(spark)) == [(date(2025, 3, 4), 7, 17.0, 4), (date(2025, 3, 4), 8, 9.0, 1)]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == persisted


def test_sales_fact_reads_a_batch_only_to_stage_it(spark, scratch):
    updater = sales_updater(spark, scratch)
    batch, reads = sales_batch(spark, [(1, 7), (2, None)], [(1, 1, 10), (1, 1, 10), (2, 1, 5), (3, 1, 9)])
    updater(batch, 0)
    assert reads.value == 2 * 6  # once for the headers, once for the lines
    rows = {(r.invoice_id, r.line_seq, r.company_id, int(r.net)) for r in updater.fact(spark).collect()}
    assert rows == {(1, 1, 7, 10), (2, 1, None, 5)}

    # A line alone, a header alone, and then neither.
    updater(sales_batch(spark, [], [(1, 2, 4)])[0], 1)
    updater(sales_batch(spark, [(3, 8)], [])[0], 2)
    updater(batch.limit(0), 3)
    rows = sorted((r.invoice_id, r.line_seq, int(r.net)) for r in updater.fact(spark).collect())
    assert rows == [(1, 1, 10), (1, 2, 4), (2, 1, 5), (3, 1, 9)]


def test_partner_deletes_read_a_batch_twice(spark, scratch):
    """Once for deletes and records, once for invoices.  All rows are made up for the test."""
    def row(feed, **values):
        return tuple(tuple(values.get(c) for c in schema_of(name).names) if name == feed else None for name in FEEDS)

    rows = [row("requests", action="partner_delete", partner_id=5), row("requests", action="partner_delete", partner_id=5),
            row("requests", action="partner_delete"), row("requests", action="other", partner_id=6), row("requests", partner_id=6),
            row("partner_changes", op="D", partner_id=7), row("partner_changes", op="U", partner_id=6),
            row("partner_changes", op="D", partner_id=8), row("invoices", partner_id=8), row("invoices"),
            row("records", row_id=1, source="contacts", partner_id=5), row("records", row_id=1, source="contacts", partner_id=5),
            row("records", row_id=2, source="images", owner_type="P", owner_id=7), row("records", row_id=3, source="visits"),
            row("records", row_id=4, source="contracts", partner_id=5), row("records", row_id=5, source="units", partner_id=8),
            row("records", source="units", partner_id=7), row("records", row_id=6, partner_id=7)]
    batch, reads = counted(spark, rows, ", ".join(f"{name} struct<{schema_of(name).simpleString()[7:-1]}>" for name in FEEDS))
    sellers = spark.createDataFrame([(3, 7), (4, 6)], "seller_id long, partner_id long")
    portfolios = spark.createDataFrame([(5, 3), (6, 3)], "partner_id long, seller_id long")
    deletes = PartnerDeletes(sellers, portfolios, scratch, buckets=4)
    deletes(batch, 0)
    assert reads.value == 2 * len(rows)
    want = [("portfolios", 5, 5), ("records", 1, 5), ("records", 2, 7), ("records", None, 7), ("sellers", 3, 7)]
    assert spark_rows(deletes.effects(spark)) == want
    assert [r.partner_id for r in deletes.refused(spark).collect()] == [8]
    deletes(batch.limit(0), 1)
    assert spark_rows(deletes.effects(spark)) == want
