"""Seller rosters and their allocations.

Rosters (``plan_sellers``) are small per plan but the allocations multiply
roster rows by plan groups or daily rows.  The joins that fan out are written
as broadcasts of the (size-checked) roster, so a plan's rows are spread over
the tasks that hold its groups instead of landing in one task keyed by plan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.functions.money import SUM_TYPE, pct_of, sum_money
from salesplan.functions.periods import roll_to_weekday
from salesplan.plans.common import in_days, number_within
from salesplan.sources.dims import bounded_broadcast

ROSTER_COLUMNS = ["plan_id", "seller_seq", "seller_id", "share_pct", "revenue", "manager_id", "user_group_id"]


def seller_revenue(base: DataFrame, start: date, end: date) -> DataFrame:
    """Raw net revenue per seller over ``[start, end]`` (all products, known or not)."""
    return (in_days(base, start, end).groupBy("seller_id")
            .agg(sum_money(F.col("net")).alias("raw_revenue")))


def counted_revenue(revenue: DataFrame, sellers: DataFrame) -> DataFrame:
    """Revenue that counts for a roster: 0 when none, NULL, or the seller is not active."""
    active = sellers.filter(F.col("is_active") == "S").select("seller_id", F.lit(True).alias("_active"))
    joined = revenue.join(active, "seller_id", "left")
    value = F.when(F.col("_active").isNotNull(), F.coalesce(F.col("raw_revenue"), F.lit(0))).otherwise(F.lit(0))
    return joined.select("seller_id", "raw_revenue", value.cast(SUM_TYPE).alias("revenue"))


def recalculate_seller_shares(roster: DataFrame, revenue: DataFrame) -> DataFrame:
    """The roster with refreshed revenue and share of the plan's total.

    A seller listed twice counts once in the total; shares need not sum to 100.
    """
    rows = (roster.drop("revenue", "share_pct")
            .join(revenue.select("seller_id", "revenue"), "seller_id", "left")
            .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(SUM_TYPE))))
    totals = (rows.select("plan_id", "seller_id", "revenue").dropDuplicates(["plan_id", "seller_id"])
              .groupBy("plan_id").agg(F.sum("revenue").alias("_total")))
    return (rows.join(totals, "plan_id", "left")
            .withColumn("share_pct", pct_of(F.col("revenue"), F.col("_total")))
            .select(*ROSTER_COLUMNS))


def _next_seq(kept: DataFrame, plan_ids: DataFrame) -> DataFrame:
    return (plan_ids.join(kept.groupBy("plan_id").agg(F.max("seller_seq").alias("_max")), "plan_id", "left")
            .select("plan_id", F.coalesce(F.col("_max"), F.lit(0)).alias("_offset")))


def sellers_by_manager(roster: DataFrame, plan_ids: DataFrame, sellers: DataFrame, revenue: DataFrame,
                       manager_id: int) -> DataFrame:
    """Selected plans' rosters after rebuilding ``manager_id``'s team.

    Removed: rows of this manager or of any user group (a NULL test keeps the
    row).  Added: every seller of the manager, active or not, sold or not,
    with counted revenue and share of the team's total, numbered after the
    kept rows by share (descending) then seller id.
    """
    selected = roster.join(plan_ids, "plan_id", "left_semi")
    drop = F.coalesce(F.col("manager_id") == F.lit(manager_id), F.lit(False)) | F.col("user_group_id").isNotNull()
    kept = selected.filter(~drop)
    team = (sellers.filter(F.col("manager_id") == F.lit(manager_id)).select("seller_id")
            .join(revenue.select("seller_id", "revenue"), "seller_id", "left")
            .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(SUM_TYPE))))
    team_total = team.agg(F.sum("revenue").alias("_team_total"))
    team = (team.crossJoin(F.broadcast(team_total))
            .withColumn("share_pct", pct_of(F.col("revenue"), F.col("_team_total"))).drop("_team_total"))
    # Each selected plan gets the whole team: the output is plans x team members,
    # both small dimension sets, joined through a broadcast of the plans.
    added = team.crossJoin(bounded_broadcast(_next_seq(kept, plan_ids)))
    added = number_within(added, ["plan_id"], [F.col("share_pct").desc_nulls_last(), F.col("seller_id")],
                          "seller_seq", F.col("_offset"))
    added = added.select("plan_id", "seller_seq", "seller_id", "share_pct", "revenue",
                         F.lit(manager_id).cast("bigint").alias("manager_id"),
                         F.lit(None).cast("bigint").alias("user_group_id"))
    return _as_roster(kept).unionByName(added)


def sellers_by_user_group(roster: DataFrame, plan_ids: DataFrame, sellers: DataFrame, users: DataFrame,
                          revenue: DataFrame, user_group_id: int, calling_user_id: int,
                          excluded: tuple[int, ...]) -> DataFrame:
    """Selected plans' rosters rebuilt from the active sellers of a user group.

    Removed: rows whose user group is NULL or this group.  Added: active,
    non-excluded sellers with non-zero last-month revenue and a user in the
    group.  The share's denominator counts only added sellers whose user has
    ever logged in, so shares may exceed 100 in total.  The manager is the
    calling user's seller.
    """
    selected = roster.join(plan_ids, "plan_id", "left_semi")
    drop = F.col("user_group_id").isNull() | (F.col("user_group_id") == F.lit(user_group_id))
    kept = selected.filter(~drop)
    group_users = users.filter(F.col("user_group_id") == F.lit(user_group_id))
    logged = group_users.filter(F.col("last_access_at").isNotNull()).select("seller_id").distinct()
    members = (sellers.filter((F.col("is_active") == "S") & ~F.col("seller_id").isin(list(excluded)))
               .select("seller_id")
               .join(group_users.select("seller_id"), "seller_id", "left_semi")
               .join(revenue.select("seller_id", F.col("raw_revenue").alias("revenue")), "seller_id", "inner")
               .filter(F.col("revenue").isNotNull() & (F.col("revenue") != 0)))
    counted = members.join(logged, "seller_id", "left_semi").agg(F.sum("revenue").alias("_den"))
    # user_id is unique, so this is the calling user's seller (NULL without such a user).
    manager = (users.filter(F.col("user_id") == F.lit(calling_user_id))
               .agg(F.min("seller_id").alias("_manager")))
    # One-row tables (denominator, manager) and the selected plans are attached
    # by broadcast; the output is plans x group members.
    added = (members.crossJoin(F.broadcast(counted))
             .join(F.broadcast(manager), F.lit(True), "left")
             .crossJoin(bounded_broadcast(_next_seq(kept, plan_ids))))
    added = number_within(added, ["plan_id"], [F.col("seller_id")], "seller_seq", F.col("_offset"))
    added = added.select("plan_id", "seller_seq", "seller_id",
                         pct_of(F.col("revenue"), F.col("_den")).alias("share_pct"),
                         F.col("revenue").cast(SUM_TYPE).alias("revenue"),
                         F.col("_manager").cast("bigint").alias("manager_id"),
                         F.lit(user_group_id).cast("bigint").alias("user_group_id"))
    return _as_roster(kept).unionByName(added)


def _as_roster(df: DataFrame) -> DataFrame:
    return df.select("plan_id", "seller_seq", "seller_id", F.col("share_pct").cast("double").alias("share_pct"),
                     F.col("revenue").cast(SUM_TYPE).alias("revenue"), "manager_id", "user_group_id")


def seller_group_targets(roster: DataFrame, plan_groups: DataFrame) -> DataFrame:
    """Every roster row x plan_groups row of the same plan: ``group target x share / 100``.

    A plan with sellers but no groups gives one row per roster row with NULL
    group and target.  The roster is broadcast (size-checked) and the groups
    stream, so a large plan is spread over tasks.
    """
    r = roster.select("plan_id", "seller_seq", "seller_id", F.col("share_pct").cast("double").alias("_share"))
    g = plan_groups.select("plan_id", "group_seq", "group_id", F.col("target").cast("double").alias("_target"))
    paired = g.join(bounded_broadcast(r), "plan_id", "inner").select(
        "plan_id", "seller_seq", "seller_id", "group_seq", "group_id",
        (F.col("_target") * F.col("_share") / F.lit(100.0)).alias("target"))
    lonely = r.join(g.select("plan_id").distinct(), "plan_id", "left_anti").select(
        "plan_id", "seller_seq", "seller_id", F.lit(None).cast("bigint").alias("group_seq"),
        F.lit(None).cast("bigint").alias("group_id"), F.lit(None).cast("double").alias("target"))
    return paired.unionByName(lonely)


def seller_daily_targets(roster: DataFrame, daily: DataFrame, year: int) -> DataFrame:
    """Every roster row x daily group target of the same plan, dated on ``year``'s working day."""
    r = roster.select("plan_id", "seller_seq", "seller_id", F.col("share_pct").cast("double").alias("_share"))
    d = daily.select("plan_id", "group_id", F.col("day").alias("source_date"),
                     F.col("target").cast("double").alias("_target"))
    return d.join(bounded_broadcast(r), "plan_id", "inner").select(
        "plan_id", "seller_seq", "seller_id", "group_id", "source_date",
        roll_to_weekday(F.col("source_date"), year).alias("day"),
        (F.col("_target") * F.col("_share") / F.lit(100.0)).alias("target"))


def seller_group_actuals(base: DataFrame, mapping: DataFrame, plans: DataFrame, roster: DataFrame,
                         plan_groups: DataFrame) -> DataFrame:
    """Net revenue per roster seller and plan group in each plan's own effective month.

    The per-plan date range is an equi-join on the month (``trunc(day)`` =
    the plan's month), not a range join.
    """
    dated = (plans.filter(F.col("effective_date").isNotNull())
             .join(roster.select("plan_id").distinct(), "plan_id", "left_semi")
             .select("plan_id", F.trunc("effective_date", "month").alias("month")))
    on_roster = roster.select("plan_id", "seller_id").distinct()
    sales = (base.filter(F.col("leaf_id").isNotNull())
             .withColumn("month", F.trunc("day", "month"))
             .join(bounded_broadcast(dated), "month", "inner")
             .join(on_roster, ["plan_id", "seller_id"], "left_semi")
             .join(mapping.drop("hops"), ["plan_id", "leaf_id"], "inner"))
    growth = (plan_groups.groupBy("plan_id", "group_id")
              .agg(F.min(F.struct("group_seq", "growth_pct")).alias("_g"))
              .select("plan_id", "group_id", F.col("_g.growth_pct").alias("growth_pct")))
    return (sales.groupBy("plan_id", "seller_id", "group_id").agg(F.sum("net").alias("_net"))
            .join(growth, ["plan_id", "group_id"], "left")
            .select("plan_id", "seller_id", "group_id", "growth_pct",
                    F.round(F.col("_net"), 2).cast("decimal(38,2)").alias("revenue")))
