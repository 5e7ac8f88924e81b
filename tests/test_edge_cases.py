"""Hand-worked cases for the rules that are easy to misread.  All rows are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from salesplan.functions.money import net_value, operation_sign
from salesplan.functions.periods import month_window, roll_to_weekday
from salesplan.operators import checks, hierarchy, partners, sessions
from salesplan.plans import companies, groups, reports, sellers
from salesplan.plans.common import replace_plan_rows
from salesplan.sources.tables import schema_of

D = Decimal
BASE = "company_id bigint, seller_id bigint, leaf_id bigint, day date, net decimal(38,6), lines bigint"


def test_net_value_bonus_return_and_null(spark):
    rows = [(D("100"), D("10"), D("5"), D("3"), D("2"), D("0.95"), "N", 1),
            (D("100"), D("10"), D("5"), D("3"), D("2"), D("0.95"), "S", 1),
            (D("100"), D("10"), D("5"), D("3"), D("2"), D("0.95"), "N", -1),
            (D("100"), None, D("5"), D("3"), D("2"), D("0.95"), "N", 1)]
    df = spark.createDataFrame(rows, "g decimal(15,2), d decimal(15,2), r decimal(15,2), s decimal(15,2), "
                                     "e decimal(15,2), f decimal(7,4), bonus string, sign int")
    net = net_value(F.col("g"), F.col("d"), F.col("r"), F.col("s"), F.col("e"), F.col("f"),
                    operation_sign(F.col("bonus"), F.col("sign")))
    got = [r[0] for r in df.select(net).collect()]
    assert got == [D("85.500000"), D("0.000000"), D("-85.500000"), None]


def test_month_windows_keep_true_month_ends():
    assert month_window(date(1997, 2, 10), 12) == (date(1996, 2, 1), date(1996, 2, 29))
    assert month_window(date(1998, 9, 30), 1) == (date(1998, 8, 1), date(1998, 8, 31))
    assert month_window(date(2025, 1, 31), 1) == (date(2024, 12, 1), date(2024, 12, 31))


def test_roll_to_weekday(spark):
    days = [date(1997, 9, 5), date(1997, 9, 6), date(1997, 9, 7), date(1997, 10, 31), date(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(roll_to_weekday(F.col("d"), 1998)).collect()]
    assert got[:4] == [date(1998, 9, 7)] * 3 + [date(1998, 11, 2)]
    got25 = df.filter(F.col("d") == date(2024, 2, 29)).select(roll_to_weekday(F.col("d"), 2025)).first()[0]
    assert got25 == date(2025, 2, 28)


def _chain(spark):
    # Groups 1 (root) to 7, each the child of the previous one.
    rows = [(i, i - 1 if i > 1 else None, f"G{i}", "S", "S") for i in range(1, 8)]
    return spark.createDataFrame(rows, schema_of("product_groups"))


def _listing(spark, plan_groups):
    return spark.createDataFrame(
        [(p, i + 1, g, None, None, None, 0, datetime(2025, 1, 1)) for i, (p, g) in enumerate(plan_groups)],
        schema_of("plan_groups"))


def test_nearest_plan_group_chain(spark):
    anc = hierarchy.group_ancestors(_chain(spark))
    m1 = dict(hierarchy.nearest_plan_group(anc, _listing(spark, [(1, 1)])).select("leaf_id", "group_id").collect())
    assert m1 == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}
    m2 = hierarchy.nearest_plan_group(anc, _listing(spark, [(1, 1), (1, 3), (1, 3)]))
    assert dict(m2.select("leaf_id", "group_id").collect()) == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 3, 7: 3}


def test_hierarchy_paths_orphans_and_cycles(spark):
    rows = [(1, None, "root", "N", "S"), (2, 1, "child", "S", "S"), (3, 99, "orphan", "S", "S"),
            (4, 5, "loop a", "S", "S"), (5, 4, "loop b", "S", "S"), (6, 4, "into loop", "S", "S")]
    pg = spark.createDataFrame(rows, schema_of("product_groups"))
    got = {r["group_id"]: r for r in hierarchy.group_hierarchy_paths(pg).collect()}
    assert (got[2]["root_id"], got[2]["depth"], got[2]["path"], got[2]["missing_parent"]) == (1, 1, "1/2", False)
    assert (got[3]["root_id"], got[3]["depth"], got[3]["path"], got[3]["missing_parent"]) == (3, 0, "3", True)
    for g in (4, 5, 6):
        assert got[g]["root_id"] is None and got[g]["path"] is None
    closure = {(r[0], r[1]) for r in hierarchy.subtree_closure(pg).collect()}
    assert (2, 1) in closure and (4, 5) in closure and (6, 5) in closure and (3, 99) not in closure


def test_recalculate_keeps_growth_and_unsold_rows(spark):
    pg = spark.createDataFrame(
        [(1, 1, 10, D("1"), None, D("1"), 0, datetime(2025, 1, 1)),
         (1, 2, 20, D("1"), D("0"), D("1"), 0, datetime(2025, 1, 1)),
         (1, 3, 30, D("7"), D("5"), D("8"), 0, datetime(2025, 1, 1))], schema_of("plan_groups"))
    baselines = spark.createDataFrame([(1, 10, D("200"), D("400")), (1, 20, D("200"), D("400"))],
                                      "plan_id bigint, group_id bigint, revenue decimal(38,6), plan_total decimal(38,6)")
    plans = spark.createDataFrame([(1,)], "plan_id bigint")
    got = {r["group_id"]: r for r in groups.recalculate_plan_groups(pg, baselines, plans).collect()}
    assert got[10]["target"] == D("220") and got[10]["growth_pct"] is None
    assert got[20]["target"] == D("200")
    assert (got[30]["baseline"], got[30]["target"]) == (D("7"), D("8"))


def _sellers(spark, rows):
    return spark.createDataFrame(rows, schema_of("sellers"))


def _revenue(spark, rows):
    return spark.createDataFrame(rows, "seller_id bigint, raw_revenue decimal(38,6)")


def test_manager_team_shares(spark):
    s = _sellers(spark, [(1, "A", 9, "S", None, None), (2, "B", 9, "S", None, None),
                         (3, "C", 9, "S", None, None), (4, "D", 9, "N", None, None)])
    rev = sellers.counted_revenue(_revenue(spark, [(1, D(300)), (2, D(100)), (4, D(500))]), s)
    roster = spark.createDataFrame([(7, 1, 50, D(1), D(1), 8, None)], schema_of("plan_sellers"))
    plans = spark.createDataFrame([(7,)], "plan_id bigint")
    out = {r["seller_id"]: r for r in sellers.sellers_by_manager(roster, plans, s, rev, 9).collect()}
    assert out[50]["seller_seq"] == 1
    assert [round(out[i]["share_pct"], 6) for i in (1, 2, 3, 4)] == [75.0, 25.0, 0.0, 0.0]
    assert [out[i]["seller_seq"] for i in (1, 2, 3, 4)] == [2, 3, 4, 5]


def test_user_group_shares_count_only_logged_in_users(spark):
    s = _sellers(spark, [(1, "A", 9, "S", None, None), (2, "B", 9, "S", None, None)])
    users = spark.createDataFrame([(11, "a", 1, 2, datetime(2025, 1, 1)), (12, "b", 2, 2, None),
                                   (5, "caller", 33, 1, None)], schema_of("users"))
    rev = _revenue(spark, [(1, D(300)), (2, D(100))])
    roster = spark.createDataFrame([], schema_of("plan_sellers"))
    plans = spark.createDataFrame([(7,)], "plan_id bigint")
    out = {r["seller_id"]: r for r in
           sellers.sellers_by_user_group(roster, plans, s, users, rev, 2, 5, (0, 76)).collect()}
    assert round(out[1]["share_pct"], 4) == 100.0 and round(out[2]["share_pct"], 4) == 33.3333
    assert out[1]["manager_id"] == 33


def test_company_targets_example(spark):
    b = spark.createDataFrame([(1, 1, 10, D(300), None), (1, 2, 20, D(100), D(20)), (1, 3, 30, None, None)],
                              "plan_id bigint, company_seq bigint, company_id bigint, baseline decimal(38,6), "
                              "growth_pct decimal(17,10)")
    got = {r["company_id"]: r for r in companies.company_targets(b, date(2025, 5, 1), date(2025, 5, 31)).collect()}
    assert [round(got[c]["weight_pct"], 6) for c in (10, 20, 30)] == [75.0, 25.0, 0.0]
    assert [round(got[c]["target"], 6) for c in (10, 20, 30)] == [330.0, 120.0, 0.0]


def test_leaf_seller_rows_only_where_leaf_is_the_plan_group(spark):
    base = spark.createDataFrame([(1, 5, 2, date(2024, 6, 3), D(10), 1), (1, 6, 2, date(2024, 6, 3), D(5), 1)], BASE)
    mapping = spark.createDataFrame([(1, 2, 1, 1)], "plan_id bigint, leaf_id bigint, group_id bigint, hops int")
    elements = spark.createDataFrame([(1, 1, 1, None, None)], "plan_id bigint, company_seq bigint, company_id bigint, "
                                                                "baseline decimal(20,6), growth_pct decimal(17,10)")
    args = (elements, base, mapping, date(2024, 6, 1), date(2024, 6, 30))
    assert companies.company_leaf_seller_sales(*args).count() == 0
    assert companies.company_leaf_seller_sales(*args, by_leaf=True).count() == 2


def _attainment(spark, actual):
    rows = [(1, 1, 100, D(actual), D(100)), (1, 2, 101, D(actual), D(200))]
    df = spark.createDataFrame(rows, "company_id bigint, tier int, plan_id bigint, actual decimal(38,6), "
                                     "target decimal(38,6)")
    return df.withColumn("gap", (F.col("target") - F.col("actual")).cast("decimal(38,6)"))


def test_current_tier_cases(spark):
    comp = spark.createDataFrame([(1,)], "company_id bigint")
    for actual, want in ((50, (1, 100)), (100, (2, 200)), (250, (3, 200))):
        r = reports.current_tier(_attainment(spark, actual), comp).first()
        assert (r["tier"], int(r["target"])) == want
    empty = _attainment(spark, 0).limit(0)
    r = reports.current_tier(empty, comp).first()
    assert (r["tier"], r["target"], r["actual"]) == (None, None, None)


def test_share_report_special_parent_only_with_sales(spark):
    pg = spark.createDataFrame([(90000000, None, "special", "N", "S"), (90010000, 90000000, "sold", "S", "S"),
                                (90020000, 90000000, "unsold", "S", "S"), (10000000, None, "root", "N", "S"),
                                (10010000, 10000000, "plain unsold", "S", "S")], schema_of("product_groups"))
    products = spark.createDataFrame([(1, 90010000, "p", "S")], schema_of("products"))
    inv = spark.createDataFrame([(1, 1, 1, 1, 3200, datetime(2020, 1, 1), "A", datetime(2024, 6, 5),
                                  datetime(2024, 6, 5), D(1))], schema_of("invoices"))
    items = spark.createDataFrame([(1, 1, 1, D(1), D(50), D(0), D(0), D(0), D(0)),
                                   (1, 1, 1, D(1), D(50), D(0), D(0), D(0), D(0))], schema_of("invoice_items"))
    out = {r["group_id"]: r["share_pct"] for r in
           reports.product_group_share(inv, items, products, pg, date(2024, 6, 1), date(2024, 6, 30), "06/2024").collect()}
    assert out == {90010000: D("100.0000"), 10010000: D("0.0000")}


def test_close_duplicate_sessions(spark):
    as_of = datetime(2025, 12, 31)
    rows = [(1, 1, datetime(2025, 12, 30, 8), None), (1, 2, datetime(2025, 12, 30, 9), None),
            (1, 3, datetime(2025, 12, 30, 10), None), (2, 4, datetime(2025, 12, 30, 8), datetime(2025, 12, 30, 7)),
            (2, 5, datetime(2025, 12, 30, 9), None), (3, 6, datetime(2025, 1, 1), None)]
    df = spark.createDataFrame(rows, schema_of("sessions"))
    out = {r["session_seq"]: r["logout_at"] for r in sessions.close_duplicate_sessions(df, as_of).collect()}
    assert out[1] is None and out[2] == as_of and out[3] == as_of
    assert out[4] == datetime(2025, 12, 30, 7) and out[5] == as_of and out[6] is None
    again = sessions.close_duplicate_sessions(
        sessions.close_duplicate_sessions(df, as_of).drop("_closed"), as_of).drop("_closed")
    assert {r["session_seq"]: r["logout_at"] for r in again.collect()} == out


def _image(pid, **kw):
    base = dict(partner_id=pid, name="N", legal_name="L", tax_number="1", state_registration=None,
                street_number=None, address_extra=None, street_id=None, district_id=None, city_id=None,
                flex_balance=None, allows_cut="N")
    base.update(kw)
    return tuple(base.values())


def _changes(spark, rows):
    return spark.createDataFrame(rows, schema_of("partner_changes"))


def test_flex_balance_guard(spark):
    t = datetime(2025, 1, 1)
    rows = [(1, "U", t, 0, 1, _image(1, flex_balance=D(10)), _image(1, flex_balance=D(-5))),
            (2, "U", t, 0, 2, _image(2, flex_balance=D(-10)), _image(2, flex_balance=D(-5))),
            (3, "I", t, 0, 3, None, _image(3, flex_balance=D(-1))),
            (4, "U", t, 0, 4, _image(4, flex_balance=D(5)), _image(4, flex_balance=None)),
            (1, "U", t, 0, 1, _image(1, flex_balance=D(10)), _image(1, flex_balance=D(-5)))]
    got = {r["change_seq"]: r["reason"] for r in partners.guard_flex_balance(_changes(spark, rows)).collect()}
    assert set(got) == {1, 3}
    assert "partner 1" in got[1]


def test_apply_changes_delete_and_reinsert_and_merge_is_idempotent(spark):
    t = datetime(2025, 1, 1)
    rows = [(1, "I", t, 0, 1, None, _image(1, legal_name="A")),
            (2, "U", t, 0, 1, _image(1, legal_name="A"), _image(1, legal_name="B")),
            (3, "D", t, 0, 1, _image(1, legal_name="B"), None),
            (4, "I", datetime(2024, 1, 1), 0, 2, None, _image(2, allows_cut="S")),
            (5, "D", t, 0, 2, _image(2), None),
            (6, "I", t, 0, 2, None, _image(2, legal_name="again")),
            (7, "U", t, 0, 3, None, _image(3, allows_cut="S"))]
    feed = _changes(spark, rows)
    acc = partners.accepted_changes(feed, partners.guard_flex_balance(feed))
    final = partners.final_partners(acc)
    got = {r["partner_id"]: r for r in final.collect()}
    assert set(got) == {2, 3} and got[2]["legal_name"] == "again" and got[2]["last_change_seq"] == 6
    assert partners.derive_global_flag(final).first()["uses_cut_check"] == "S"
    merged = partners.merge_partners(final, acc)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, final.collect()))
    cleared = partners.final_partners(acc.filter(F.col("change_seq") != 7))
    assert partners.derive_global_flag(cleared).first()["uses_cut_check"] == "N"


def test_audit_sentinels_and_backfill(spark):
    t = datetime(2025, 3, 1)
    rows = [(1, "U", t, 0, 1, _image(1, city_id=None, legal_name=None), _image(1, city_id=0, legal_name="null")),
            (2, "U", t, 0, 2, _image(2, street_id=5, city_id=7), _image(2, street_id=7, city_id=9))]
    feed = _changes(spark, rows)
    fiscal = spark.createDataFrame([(1,), (2,)], "partner_id bigint")
    fields = partners.audit_field_changes(feed, fiscal)
    assert fields.filter("partner_id = 1").count() == 0
    trail = {(r["field"], r["content"], r["kind"]) for r in partners.partner_audit_trail(fields).collect()}
    assert trail == {("street_id", "5", "old"), ("street_id", "7", "new"), ("city_id", "9", "new")}
    stored = spark.createDataFrame([(2, "5")], "partner_id bigint, content string")
    trail2 = {(r["field"], r["kind"]) for r in partners.partner_audit_trail(fields, stored).collect()}
    assert ("street_id", "old") not in trail2


def test_typed_cascade_removes_only_owner_type(spark):
    deleted = spark.createDataFrame([(5,)], "partner_id bigint")
    typed = spark.createDataFrame([(1, "P", 5), (2, "X", 5), (3, "P", 6)], "row_id int, owner_type string, owner_id bigint")
    child = spark.createDataFrame([(1, 5), (2, 6)], "row_id int, partner_id bigint")
    out = partners.cascade_delete({"contacts": (child, "partner_id")}, deleted,
                                  {"attachments": (typed, "owner_type", "owner_id")})
    assert sorted(r["row_id"] for r in out["attachments"].collect()) == [2, 3]
    assert [r["row_id"] for r in out["contacts"].collect()] == [2]


def test_conform_schema_flags_bytes_not_characters(spark):
    df = spark.createDataFrame([("ÇÃÕÉÍÓ", "12"), ("short", "x")], "kind string, transfer_id string")
    out = checks.conform_schema(df, schema_of_transfer(), {"kind": 10}).collect()
    assert out[0]["_violations"] == ["kind"] and out[1]["_violations"] == ["transfer_id"]
    assert out[0]["transfer_id"] == 12 and out[1]["transfer_id"] is None and out[0]["region_id"] is None


def schema_of_transfer():
    from pyspark.sql.types import StructType
    return StructType.fromDDL("transfer_id bigint, kind string, region_id bigint")


def test_replace_plan_rows_clears_selected_plan(spark):
    existing = spark.createDataFrame([(2, 1), (3, 1)], "plan_id bigint, x int")
    fresh = existing.limit(0)
    out = replace_plan_rows(existing, fresh, spark.createDataFrame([(2,)], "plan_id bigint"))
    assert [tuple(r) for r in out.collect()] == [(3, 1)]


def test_next_row_across_slices_matches_lead(spark):
    from pyspark.sql import Window

    from salesplan.operators.succession import with_next

    # Made-up feed: key 1 is hot and spans many slices (with gaps), key 2 has one row,
    # key 3 has a NULL carried value on a row that is some other row's next.
    rows = [(1, s, f"v{s}") for s in (1, 2, 3, 9, 10, 30, 31, 32, 70, 200)]
    rows += [(2, 5, "only"), (3, 4, None), (3, 8, "x"), (3, 12, None), (3, 13, "y")]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v string")
    got = with_next(df, "k", "seq", ["v"], slice_width=4)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select("*", F.lead("seq").over(w).alias("next_seq"), F.lead("v").over(w).alias("next_v"))
    cols = ["k", "seq", "v", "next_seq", "next_v"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in want.select(*cols).collect())


def _climb_by_hand(parents):
    """Walk each group's parents one by one: (root, depth, path, missing_parent) or None on a cycle,
    and the set of groups reached."""
    out, reached = {}, {}
    for g in parents:
        seen, node, cyclic = [g], g, False
        while parents.get(node) is not None:
            nxt = parents[node]
            if nxt in seen:
                cyclic = True
                break
            seen.append(nxt)
            if nxt not in parents:
                break
            node = nxt
        groups = [n for n in seen if n in parents]
        reached[g] = set(groups)
        if cyclic:
            out[g] = None
        else:
            out[g] = (groups[-1], len(groups) - 1, "/".join(str(n) for n in reversed(groups)),
                      seen[-1] not in parents)
    return out, reached


def test_unbounded_climb_matches_walk_on_random_forest(spark):
    import random

    rnd = random.Random(7)
    # Made-up hierarchy: a 40-deep chain, random trees, a self-loop, a 3-cycle with a tail,
    # and parents that are not groups.
    parents = {1: None}
    for g in range(2, 41):
        parents[g] = g - 1
    for g in range(41, 120):
        parents[g] = rnd.choice([None, rnd.randrange(1, g), rnd.randrange(1, g), 5000 + g])
    parents.update({200: 200, 201: 202, 202: 203, 203: 201, 204: 201, 205: 204})
    rows = [(g, p, f"g{g}", "S", "S") for g, p in parents.items()]
    pg = spark.createDataFrame(rows, schema_of("product_groups"))
    want, reached = _climb_by_hand(parents)
    got = {r["group_id"]: r for r in hierarchy.group_hierarchy_paths(pg).collect()}
    for g, w in want.items():
        r = got[g]
        if w is None:
            assert (r["root_id"], r["depth"], r["path"], r["missing_parent"]) == (None, None, None, False), g
        else:
            assert (r["root_id"], r["depth"], r["path"], r["missing_parent"]) == w, g
    closure = {}
    for leaf, group in hierarchy.subtree_closure(pg).collect():
        closure.setdefault(leaf, set()).add(group)
    assert closure == reached


def test_return_and_bonus_share_by_operation_class(spark):
    from salesplan.operators.analytics import return_and_bonus_share

    v = datetime(2025, 1, 1)
    # Made-up versions: a sale, a bonus (another outgoing code), a return (incoming).
    ops = [(3200, v, "sale", "N", 1, -1, "S"), (3300, v, "bonus", "S", 1, -1, "S"),
           (1200, v, "return", "N", -1, 1, "S"), (1100, v, "purchase", "N", 1, 1, "S")]
    mar, apr = datetime(2025, 3, 5), datetime(2025, 4, 7)
    invoices = [(1, 7, None, None, 3200, v, "A", mar, mar, D("1.0000")),
                (2, 7, None, None, 3300, v, "A", mar, mar, D("1.0000")),
                (3, 7, None, None, 1200, v, "A", mar, mar, D("0.5000")),
                (4, 7, None, None, 3300, v, "C", mar, mar, D("1.0000")),   # not authorised
                (5, 7, None, None, 3200, datetime(2024, 1, 1), "A", mar, mar, D("1.0000")),  # unknown version
                (6, 7, None, None, 1100, v, "A", mar, mar, D("1.0000")),   # neither class
                (7, 7, None, None, 3200, v, "A", apr, apr, D("1.0000"))]
    z = D("0")
    items = [(1, 1, 10, D("1"), D("100"), D("10"), z, z, z), (1, 1, 10, D("1"), D("100"), D("10"), z, z, z),
             (1, 2, 10, D("1"), D("50"), None, z, z, z),
             (2, 1, 10, D("1"), D("9"), z, z, z, z),
             (3, 1, 10, D("1"), D("40"), z, z, z, z),
             (4, 1, 10, D("1"), D("999"), z, z, z, z), (5, 1, 10, D("1"), D("999"), z, z, z, z),
             (6, 1, 10, D("1"), D("999"), z, z, z, z),
             (7, 1, 10, D("1"), D("200"), z, z, z, z)]
    out = return_and_bonus_share(spark.createDataFrame(invoices, schema_of("invoices")),
                                 spark.createDataFrame(items, schema_of("invoice_items")),
                                 spark.createDataFrame(ops, schema_of("operation_types")))
    got = {r["month"]: r for r in out.collect()}
    march, april = got[date(2025, 3, 1)], got[date(2025, 4, 1)]
    assert (march["gross_sales"], march["bonus_value"], march["returns_value"], march["net"]) == \
        (D("90"), D("9"), D("20"), D("90"))
    assert abs(march["bonus_share_pct"] - 10.0) < 1e-9 and abs(march["return_share_pct"] - 100 * 20 / 90) < 1e-9
    assert (april["gross_sales"], april["bonus_value"], april["returns_value"]) == (D("200"), D("0"), D("0"))
    assert april["bonus_share_pct"] == 0.0


def test_scale_settings_size_partitions_from_input():
    from salesplan.session import scale_settings

    big = scale_settings(100 * 10**12, total_cores=8000)
    parts = int(big["spark.sql.shuffle.partitions"])
    assert parts % 8000 == 0 and parts * (512 << 20) >= 100 * 10**12
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(parts)
    small = scale_settings(60 * 10**6, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24


def test_fact_load_quarantines_orphan_lines_once_and_keeps_unknown_products(spark):
    from salesplan.sources.fact import load_sales_fact

    t0 = datetime(2024, 6, 3, 9, 0)
    version = datetime(2024, 1, 1)
    invoices = spark.createDataFrame(
        [(1, 1, 10, 5, 3200, version, "A", t0, t0, D("1.0000")),
         (2, 1, 10, 5, 3200, version, "C", t0, t0, D("1.0000"))], schema_of("invoices"))
    money = (D("10.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"))
    items = spark.createDataFrame(
        [(1, 1, 100, D("1.000"), *money), (1, 1, 100, D("1.000"), *money),   # delivered twice
         (1, 2, 999, D("1.000"), *money),                                     # product not in products
         (2, 1, 100, D("1.000"), *money),                                     # header not authorised
         (3, 1, 100, D("1.000"), *money), (3, 1, 100, D("1.000"), *money)],   # no header, delivered twice
        schema_of("invoice_items"))
    ops = spark.createDataFrame([(3200, version, "sale", "N", 1, -1, "S")], schema_of("operation_types"))
    products = spark.createDataFrame([(100, 7, "p", "S")], schema_of("products"))
    load = load_sales_fact(invoices, items, ops, products)
    assert sorted((r["invoice_id"], r["line_seq"], r["leaf_id"]) for r in load.fact.collect()) == \
        [(1, 1, 7), (1, 2, None)]
    assert [(r["invoice_id"], r["line_seq"], r["reason"]) for r in load.quarantine.collect()] == \
        [(3, 1, "invoice 3 not found")]
    assert [tuple(r) for r in load.unknown_products.collect()] == [(999, 1)]
