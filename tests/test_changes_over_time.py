"""Feeds that arrive in parts and out of order, refused copies, and deletes, on rows made up for the test."""

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.jobs import masterdata, records
from salesplan.operators import checks, partners, sessions
from salesplan.plans.pipeline import RunOptions, configure_targets
from salesplan.sources.tables import Tables, schema_of
from salesplan.streaming.sales_fact import SalesFactUpdater, _tagged
from tests.helpers import tables_dir
from tests.test_edge_cases import _changes, _image

T = datetime(2025, 1, 10)


def _fact_updater(spark, folder):
    ops = spark.createDataFrame([(3200, T, "sale", "N", 1, -1, "S")], schema_of("operation_types"))
    products = spark.createDataFrame([(7, 1, "x", "S")], schema_of("products"))
    return SalesFactUpdater(ops, products, folder, with_daily=True, buckets=4)


def test_new_invoices_leave_older_months_alone(spark, scratch):
    """A later batch rewrites only months that its invoices are, or were, billed in."""
    head, line = schema_of("invoices"), schema_of("invoice_items")
    updater = _fact_updater(spark, scratch)

    def deliver(batch_id, day, numbers):
        usual = dict(company_id=1, partner_id=5, seller_id=4, op_code=3200, op_version_at=T, einvoice_status="A",
                     billed_at=day, changed_at=day, line_seq=1, product_id=7)
        parts = [_tagged(spark.createDataFrame([tuple((usual | {"invoice_id": n}).get(f.name, Decimal(1)) for f in own)
                                                for n in numbers], own), kind, own, other)
                 for kind, own, other in (("h", head, line), ("l", line, head))]
        batch = parts[0].unionByName(parts[1])
        updater(batch, batch_id)
        return {f"{folder}/{name}": os.path.getmtime(f"{folder}/{name}") for folder, _, names in os.walk(updater.fact_path)
                for name in names if name.endswith(".parquet")}

    first = deliver(0, datetime(2025, 1, 5), range(1, 9))
    second = deliver(1, datetime(2025, 2, 5), range(11, 19))
    assert first and first.items() < second.items()
    moved = deliver(2, datetime(2025, 3, 5), [1])  # the invoice leaves January and its part of that month is rewritten
    days = {r.invoice_id: r.day.month for r in updater.fact(spark).collect()}
    assert len(days) == 16 and days[1] == 3 and days[2] == 1
    assert second.items() - first.items() < moved.items() and not first.items() & moved.items()


@pytest.mark.parametrize("first, second, left", [
    ({"einvoice_status": "P"}, {}, 1), ({}, {"einvoice_status": "C"}, 0), ({"seller_id": 9}, {"seller_id": 3}, 1),
    ({"partner_id": 5}, {"partner_id": None}, 1), ({"company_id": 8}, {"company_id": 2}, 1)])
def test_the_latest_header_counts(spark, scratch, first, second, left):
    """Whatever changes in an invoice's header, the fact and the daily totals follow its latest version."""
    head, line = schema_of("invoices"), schema_of("invoice_items")
    usual = dict(invoice_id=1, company_id=1, partner_id=5, seller_id=4, op_code=3200, op_version_at=T, einvoice_status="A",
                 billed_at=T, item_factor=Decimal(1))
    rows = [usual | first | {"changed_at": T}, usual | second | {"changed_at": datetime(2025, 6, 1)}]
    updater = _fact_updater(spark, scratch)
    item = {"invoice_id": 1, "line_seq": 1, "product_id": 7, "quantity": Decimal(1), "gross": Decimal(10)}
    item |= {f.name: Decimal(0) for f in line if f.name not in item}
    lines = _tagged(spark.createDataFrame([tuple(item[f.name] for f in line)], line), "l", line, head)
    for number, row in enumerate(rows):
        batch = _tagged(spark.createDataFrame([tuple(row[f.name] for f in head)], head), "h", head, line)
        updater(batch.unionByName(lines.select(*batch.columns)) if number == 0 else batch, number)
    got = updater.fact(spark).collect()
    assert len(got) == left
    for r in got:
        assert (r.seller_id, r.partner_id, r.company_id) == tuple(rows[1][c] for c in ("seller_id", "partner_id", "company_id"))
    assert [(r.company_id, r.lines) for r in updater.daily(spark).collect()] == [(rows[1]["company_id"], 1)] * left


def test_partner_feeds_in_any_order(spark):
    """A partner deleted by a later change stays deleted when an earlier change arrives afterwards."""
    early = _changes(spark, [(1, "I", T, 0, 1, None, _image(1)), (7, "U", T, 0, 1, _image(1), _image(1, legal_name="B"))])
    late = _changes(spark, [(10, "D", T, 0, 1, _image(1), None), (11, "I", T, 0, 2, None, _image(2))])
    for feeds in ((early, late), (late, early), (late, early, late)):
        table = deletes = None
        for feed in feeds:
            deletes = partners.last_deletes(feed, deletes)
            table = partners.final_partners(feed) if table is None else partners.merge_partners(table, feed, deletes)
        assert [r.partner_id for r in table.collect()] == [2]


def test_a_copy_without_source_changes_nothing(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    out = configure_targets(t, replace(PlanningRun(), source_plan_id=9999))
    assert out["plan_groups"].exceptAll(t.plan_groups.select(*out["plan_groups"].columns)).isEmpty()
    assert out["plan_groups"].count() == t.plan_groups.count()
    assert not out["preconditions"].filter("check = 'empty_copy_source'").isEmpty()
    assert {r.table_name for r in out["status"].filter("refused").collect()} == {"plan_groups"}


def test_an_empty_plan_gets_groups_and_companies(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    t.__dict__["plan_groups"] = t.plan_groups.filter("plan_id <> 52")
    assert t.plan_groups.filter("plan_id = 52").isEmpty()
    out = configure_targets(t, PlanningRun())
    assert not out["plan_groups"].filter("plan_id = 52").isEmpty()
    assert not out["plan_companies"].filter("plan_id = 52").isEmpty()


def test_a_rebuilt_roster_clears_seller_targets(spark):
    options = RunOptions(copy_groups=False, recalculate_groups=True, recalculate_sellers=False, by_manager=True,
                         allocate=False, split_companies=False)
    out = configure_targets(Tables(spark, tables_dir("sf0.001")), replace(PlanningRun(), manager_id=1), options)
    assert out["seller_groups"].isEmpty() and out["seller_days"].isEmpty()


def test_partner_deletes_cascade(spark, scratch):
    """Of five requested deletes one is of the protected partner and one of a partner with invoices."""
    when = "timestamp'2025-01-01 00:00:00'"
    spark.createDataFrame([(i, "partner_delete", p) for i, p in enumerate([0, 1, 2, 2, 3])],
                          "request_id long, action string, partner_id long").write.parquet(f"{scratch}/requests.parquet")
    spark.createDataFrame([(1, 1)], "invoice_id long, partner_id long").selectExpr(
        *(f.name if f.name in ("invoice_id", "partner_id") else f"cast(null as {f.dataType.simpleString()}) {f.name}"
          for f in schema_of("invoices"))).write.parquet(f"{scratch}/invoices.parquet")
    rows = [(10 * k + p, s, p, None, None) for k, s in enumerate(records.PARTNER_RECORDS) for p in range(5)]
    rows += [(100, "attachments", None, "P", 2), (101, "attachments", None, "V", 2), (102, "images", None, "P", 4)]
    spark.createDataFrame(rows, "row_id long, source string, partner_id long, owner_type string, owner_id long").withColumn(
        "surveyed_at", F.expr(when)).write.parquet(f"{scratch}/records.parquet")
    spark.createDataFrame([(3, 1), (4, None)], "partner_id long, seller_id long").write.parquet(f"{scratch}/portfolios.parquet")
    _changes(spark, [(p, "I", T, 0, p, None, _image(p)) for p in range(5)]).write.parquet(f"{scratch}/partner_changes.parquet")
    got = {r.table_name: (r.rows_before, r.rows_after)
           for r in records.cascade_partner_delete(spark, scratch, out_dir=f"{scratch}/next").collect()}
    assert got == {s: (5, 3) for s in (*records.PARTNER_RECORDS, "partners")} | {"portfolios": (2, 1), "attachments": (2, 1), "images": (1, 1)}
    for name in ("contacts", "partners"):
        assert {r.partner_id for r in spark.read.parquet(f"{scratch}/next/{name}").collect()} == {0, 1, 4}


def test_rejections_of_earlier_feeds_stay(spark, scratch):
    """Each delivery of the change feed adds what it rejects; a change delivered again is judged anew."""
    schema = schema_of("invoices")
    bought = spark.createDataFrame([tuple(7 if f.name == "partner_id" else None for f in schema)], schema)
    feeds = {"first": [(1, "D", T, 0, 0, _image(0), None), (2, "D", T, 0, 7, _image(7), None)],
             "second": [(2, "D", T, 0, 7, _image(7), None), (3, "I", T, 0, 8, None, _image(8, flex_balance=Decimal(-1)))]}
    for name, rows in feeds.items():
        _changes(spark, rows).write.parquet(f"{scratch}/{name}/partner_changes.parquet")
        bought.filter(F.lit(name == "first")).write.parquet(f"{scratch}/{name}/invoices.parquet")
    for name in ("first", "second", "second"):
        masterdata.apply_partner_changes(spark, f"{scratch}/{name}", out_dir=f"{scratch}/out")
    assert sorted(r.change_seq for r in spark.read.parquet(f"{scratch}/out/partner_rejections").collect()) == [1, 3]


def test_hours_across_a_clock_change(spark):
    """Session times have no zone, so a night on which clocks change has its plain length wherever the job runs."""
    row = (1, 1, datetime(2025, 3, 29, 23), datetime(2025, 3, 30, 5))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        table = spark.createDataFrame([row], schema_of("sessions"))
        assert sessions.user_login_activity(table).first().closed_hours == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_values_that_do_not_fit_are_flagged(spark):
    rows = spark.createDataFrame([("12", "123.45", "ok"), ("x", "99999", "much too long"), (None, None, None)],
                                 "id string, amount string, note string")
    schema = spark.createDataFrame([], "id long, amount decimal(5,2), note string, extra date").schema
    got = checks.conform_schema(rows, schema, {"note": 5}).collect()
    assert [r._violations for r in got] == [[], ["id", "amount", "note"], []]
    assert got[0].amount == Decimal("123.45") and got[1].id is None and got[0].extra is None
