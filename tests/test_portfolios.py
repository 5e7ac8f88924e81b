"""Portfolio jobs: checked, refused and repeated log lines, transfers in order, and an even division of leavers' partners."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesplan.jobs import portfolios as jobs
from salesplan.operators import portfolio
from salesplan.operators.numbering import number_sorted
from tests.helpers import tables_dir


def ids(spark, name, *values):
    return spark.createDataFrame([(v,) for v in values], f"{name} long")


def test_faults_of_log_lines(spark):
    # Made-up log lines, most of them deliberately broken.
    good = dict(id="1", changed_at="2024-02-29 10:00:00", partner_id="7", new_seller_id="2", user_id="3",
                old_seller_id=None, kind="TOTAL", region_id="10", restore_code="1")
    cases = [
        ({}, []),
        ({"id": " 01 ", "kind": ""}, ["id"]),                                   # the same id again
        ({"id": None}, ["id"]),
        ({"id": "2", "partner_id": "9" * 19}, ["partner_id"]),
        ({"id": "3", "changed_at": "2023-02-29 10:00:00"}, ["changed_at"]),
        ({"id": "4", "new_seller_id": "123456", "user_id": "3.0"}, ["new_seller_id", "user_id"]),
        ({"id": "5", "kind": "REATIVAÇÃO"}, ["kind"]),                          # 10 characters, 12 bytes
        ({"id": "6", "region_id": "11", "partner_id": "8"}, ["partner_id", "region_id"]),
        ({"id": "7", "new_seller_id": "-000002", "old_seller_id": "000002"}, ["new_seller_id"]),
        ({"id": "8", "user_id": "3\n"}, ["user_id"]),
    ]
    rows = [(n, *[(good | change)[c] for c in portfolio.LOG_COLUMNS]) for n, (change, _) in enumerate(cases)]
    lines = spark.createDataFrame(rows, "line_no long, " + ", ".join(f"{c} string" for c in portfolio.LOG_COLUMNS))
    checked = portfolio.check_transfer_log(lines, ids(spark, "seller_id", 2), ids(spark, "user_id", 3),
                                           ids(spark, "region_id", 10), ids(spark, "partner_id", 7, 7))
    got = {r["line_no"]: sorted({f["column"] for f in r["faults"]}) for r in checked.collect()}
    assert got == {n: want for n, (_, want) in enumerate(cases)}


def test_reloading_the_log_adds_nothing(spark, scratch):
    folder = tables_dir("odd")
    total = spark.read.parquet(f"{folder}/transfer_log.parquet").count()
    for _ in range(2):
        jobs.load_transfer_log(spark, folder, out_dir=scratch)
        kept = spark.read.parquet(f"{scratch}/transfer_log").count()
        aside = spark.read.parquet(f"{scratch}/transfer_log_quarantine")
        assert kept > 0 and kept + aside.count() == total and aside.filter("size(faults) = 0").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfers_follow_each_other(spark, scratch, scale):
    folder = tables_dir(scale)
    held = {r["partner_id"]: r["seller_id"] for r in spark.read.parquet(f"{folder}/portfolios.parquet").collect()}
    log = jobs.transfer_portfolio(spark, folder, out_dir=scratch).orderBy("id").collect()
    refused = {r["request_id"] for r in spark.read.parquet(f"{scratch}/refused_transfers").collect()}
    asked = spark.read.parquet(f"{folder}/requests.parquet").filter("action = 'transfer'").orderBy("request_id").collect()
    assert 0 < len(refused) < len(asked)
    want = []
    for r in asked:
        if r["request_id"] in refused:
            continue
        old = held.get(r["partner_id"])
        held[r["partner_id"]] = r["new_seller_id"]
        if old != r["new_seller_id"]:
            want.append((r["requested_at"], r["partner_id"], r["new_seller_id"], old, r["kind"]))
    assert [(r["changed_at"], r["partner_id"], r["new_seller_id"], r["old_seller_id"], r["kind"]) for r in log] == want
    assert [r["id"] for r in log] == list(range(log[0]["id"], log[0]["id"] + len(log)))
    after = spark.read.parquet(f"{scratch}/portfolios").collect()
    assert {r["partner_id"]: r["seller_id"] for r in after} == held and len(after) == len(held)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_division_is_even_and_repeatable(spark, scale):
    folder = tables_dir(scale)
    rows = jobs.divide_portfolios(spark, folder).collect()
    sellers = {r["seller_id"]: r for r in spark.read.parquet(f"{folder}/sellers.parquet").collect()}
    held = {r["partner_id"]: r["seller_id"] for r in spark.read.parquet(f"{folder}/portfolios.parquet").collect()}
    assert {r["partner_id"]: r["old_seller_id"] for r in rows} == {
        p: s for p, s in held.items() if s in sellers and sellers[s]["is_active"] != "S"}
    assert len(rows) == len({r["partner_id"] for r in rows}) > 0
    takers = defaultdict(dict)
    for s in sellers.values():
        if s["is_active"] == "S" and s["seller_id"] != 0 and s["manager_id"] is not None:
            takers[s["manager_id"]][s["seller_id"]] = Decimal(0)
    largest = defaultdict(Decimal)
    for r in rows:
        assert r["manager_id"] == sellers[r["old_seller_id"]]["manager_id"] and r["revenue"] >= 0
        team = takers.get(r["manager_id"])
        assert (r["new_seller_id"] is None) == (not team)
        if team:
            team[r["new_seller_id"]] += r["revenue"]
            largest[r["manager_id"]] = max(largest[r["manager_id"]], r["revenue"])
    assert all(max(takers[m].values()) - min(takers[m].values()) <= top for m, top in largest.items())
    assert sorted(rows, key=str) == sorted(jobs.divide_portfolios(spark, folder).collect(), key=str)


def test_numbers_run_through_all_partitions(spark):
    df = spark.range(5000).select(F.col("id"), F.when(F.col("id") % 10 == 0, 1).otherwise(0).alias("team")).repartition(7)
    rows = number_sorted(df, ["team"], [F.col("id").desc()], "place").collect()
    for team in (0, 1):
        own = sorted((r for r in rows if r["team"] == team), key=lambda r: -r["id"])
        assert [r["place"] for r in own] == list(range(1, len(own) + 1))
    assert number_sorted(df.limit(0), [], [F.col("id")], "place").count() == 0
