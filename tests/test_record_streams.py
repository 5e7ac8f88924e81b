"""Deletes, records, surveys and contracts that arrive in any order, with restarts, end up as one reading of the tables."""

import os

import pytest
from pyspark.sql import functions as F

from salesplan.jobs import streams
from salesplan.jobs.reference_sql import job_queries
from salesplan.sources.tables import read_table
from salesplan.streaming.deletes import FEEDS, start_partner_deletes
from salesplan.streaming.surveys import start_survey_check
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows, tables_dir
from tests.test_streams_and_writes import _split

SOURCE = "sf0.01"


def deliveries(scratch, order):
    """Each table of ``order`` cut into three files, and a function that delivers the next ones."""
    files = {}
    for name, backwards in order.items():
        os.makedirs(f"{scratch}/{name}")
        files[name] = _split(f"{tables_dir(SOURCE)}/{name}.parquet", f"{scratch}/split-{name}", 3,
                             order=lambda t, b=backwards: list(range(t.num_rows))[::-1 if b else 1])

    def deliver(name, count):
        for _ in range(count):
            path = files[name].pop(0)
            os.link(path, f"{scratch}/{name}/{os.path.basename(path)}")

    return deliver


def want(job, columns):
    return duck_rows(duck(tables_dir(SOURCE)), job_queries()[job], columns)


def test_deletes_reach_all_tables_in_any_order(spark, scratch):
    deliver = deliveries(scratch, {"requests": False, "partner_changes": True, "records": True, "invoices": False})
    tables = {name: read_table(spark, tables_dir(SOURCE), name) for name in ("sellers", "portfolios", "records")}
    gone = want("stream_partner_deletes", ["table_name", "row_key", "partner_id"])
    # No seller or portfolio of the sample belongs to a deleted partner, so the test gives one of each to the first.
    partner = gone[0][2]
    tables["portfolios"] = tables["portfolios"].union(spark.createDataFrame([(partner, 7)], "partner_id long, seller_id long"))
    tables["sellers"] = tables["sellers"].withColumn("partner_id", F.expr(f"if(seller_id = 3, {partner}, partner_id)"))
    # Records before their partner's delete, deletes before the invoices that forbid them.
    for arrival in ({"records": 1, "requests": 2}, {"partner_changes": 3, "records": 1, "invoices": 1},
                    {"invoices": 2, "requests": 1}, {"records": 1}):
        for name, count in arrival.items():
            deliver(name, count)
        query, deletes = start_partner_deletes(spark, {name: f"{scratch}/{name}" for name in FEEDS}, tables["sellers"],
                                               tables["portfolios"], f"{scratch}/state", buckets=4)
        query.awaitTermination()
    effects = deletes.effects(spark)
    rows = sorted([*gone, ("portfolios", partner, partner), ("sellers", 3, partner)])
    assert_same_rows(spark_rows(effects), rows)

    for name, key in (("records", "row_id"), ("portfolios", "partner_id")):
        left = {r[0] for r in deletes.current(name, tables[name]).select(key).collect()}
        assert left == {r[0] for r in tables[name].select(key).collect()} - {r[1] for r in rows if r[0] == name}
    moved = {r[1] for r in rows if r[0] == "sellers"}
    sellers = {r.seller_id: r.partner_id for r in deletes.current("sellers", tables["sellers"]).collect()}
    assert all((sellers[r.seller_id] == 0) if r.seller_id in moved else (sellers[r.seller_id] == r.partner_id)
               for r in tables["sellers"].collect())
    refused = {r.partner_id: r.reason for r in deletes.refused(spark).collect()}
    assert refused[0] == "partner 0: delete refused, the partner is protected"
    assert refused.keys().isdisjoint(r[2] for r in rows) and len(refused) > 1


def test_surveys_wait_for_their_contracts(spark, scratch):
    rows = [(1, "surveys", 5, "2024-03-01"), (2, "surveys", 6, "2024-03-02"), (3, "surveys", None, "2024-03-03"),
            (4, "contracts", 5, None), (5, "contracts", 5, "2025-01-01"), (6, "contracts", None, "2020-01-01"),
            (7, "surveys", 5, None), (8, "contacts", 6, None), (9, "surveys", 5, "2024-04-01")]
    table = spark.createDataFrame(rows, "row_id long, source string, partner_id long, day string").selectExpr(
        "row_id", "source", "partner_id", "cast(null as long) user_id", "cast(null as long) region_id",
        "cast(null as string) owner_type", "cast(null as long) owner_id", "cast(day as timestamp_ntz) surveyed_at")

    def arrive(*ids):
        table.filter(table.row_id.isin(*ids)).coalesce(1).write.mode("append").parquet(f"{scratch}/records")
        query, check = start_survey_check(spark, f"{scratch}/records", f"{scratch}/state", buckets=4)
        query.awaitTermination()
        stamps = {r.row_id: r.surveyed_at and str(r.surveyed_at.date()) for r in check.contracts(spark).collect()}
        return stamps, {r.row_id for r in check.waiting(spark).collect()}

    assert arrive(1, 2, 3, 7) == ({}, {1, 2, 3, 7})
    assert arrive(4, 5, 6, 8) == ({4: "2024-03-01", 5: "2025-01-01", 6: "2020-01-01"}, {2, 3})
    assert arrive(9, 1) == ({4: "2024-04-01", 5: "2025-01-01", 6: "2020-01-01"}, {2, 3})


@pytest.mark.parametrize("backwards", [False, True])
def test_surveys_in_any_order_equal_one_reading(spark, scratch, backwards):
    deliver = deliveries(scratch, {"records": backwards})
    for _ in range(3):
        deliver("records", 1)
        result = streams_result(spark, scratch)
    assert_same_rows(spark_rows(result), want("stream_surveys", result.columns))


def streams_result(spark, scratch):
    """The job over a folder of deliveries, resumed from one state folder."""
    if not os.path.exists(f"{scratch}/records.parquet"):
        os.symlink(f"{scratch}/records", f"{scratch}/records.parquet")
    return streams.stream_surveys(spark, scratch, state_dir=f"{scratch}/state", buckets=4)
