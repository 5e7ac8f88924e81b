"""Customer portfolios: which seller looks after which partner.

Transfers between sellers and their log, the division of a leaver's partners
among the team, and a review of what each portfolio brings in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesplan.functions.money import SUM_TYPE, sum_money
from salesplan.operators.numbering import number_sorted
from salesplan.operators.succession import with_next
from salesplan.sources.dims import bounded_broadcast

#: Number columns of the transfer log and the most digits each may have (None: what 64 bits hold).
LOG_DIGITS = {"id": None, "partner_id": None, "new_seller_id": 5, "user_id": 5, "old_seller_id": 5,
              "region_id": 10, "restore_code": 10}
LOG_COLUMNS = ["id", "changed_at", "partner_id", "new_seller_id", "user_id", "old_seller_id", "kind", "region_id",
               "restore_code"]
#: Most bytes of a transfer's kind.
KIND_BYTES = 10
#: The seller id that stands for "no seller".
NO_SELLER = 0


def fault(column: str, reason: str, wrong: Column) -> Column:
    """``{column, reason}`` where ``wrong`` holds, else NULL."""
    return F.when(wrong, F.struct(F.lit(column).alias("column"), F.lit(reason).alias("reason")))


def with_known(df: DataFrame, column: str, ids: DataFrame, few: bool = True) -> DataFrame:
    """``df`` plus ``_known_{column}``: true where the value is among the single column of ``ids``."""
    known = ids.select(F.col(ids.columns[0]).alias(column)).filter(F.col(column).isNotNull()).distinct()
    known = known.withColumn(f"_known_{column}", F.lit(True))
    return df.join(bounded_broadcast(known) if few else known, column, "left")


def unknown(column: str, table: str) -> Column:
    return fault(column, f"not in {table}", F.col(column).isNotNull() & F.col(f"_known_{column}").isNull())


def check_transfer_log(lines: DataFrame, sellers: DataFrame, users: DataFrame, regions: DataFrame,
                       partners: DataFrame) -> DataFrame:
    """Text lines of the transfer log with typed values and everything that is wrong with them.

    ``lines`` has ``line_no`` and the log's columns as text; the other tables
    hold the ids that may be referred to, in their only column.  Spaces around
    a value don't count and an empty value is NULL.  The result has
    ``line_no``, the typed columns, ``given`` (the texts as delivered) and
    ``faults``: an array of column and reason, empty for lines to load.  Of
    good lines that share an id, those after the first are at fault, too.
    """
    rows = lines.select("line_no", F.struct(*LOG_COLUMNS).alias("given"),
                        *[F.nullif(F.trim(c), F.lit("")).alias(c) for c in LOG_COLUMNS])
    typed, faults = {"kind": F.col("kind")}, [fault("id", "missing", F.col("id").isNull())]
    for name, digits in LOG_DIGITS.items():
        number = F.col(name).rlike(r"\A-?[0-9]+\z")
        typed[name] = F.when(number, F.col(name).try_cast("bigint"))
        faults.append(fault(name, "not a number", ~number))
        if digits:
            long = F.length(F.regexp_replace(name, r"\A-?0*", "")) > digits
            faults.append(fault(name, f"more than {digits} digits", number & long))
        else:
            faults.append(fault(name, "over 64 bits", number & typed[name].isNull()))
    time = F.col("changed_at").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    typed["changed_at"] = F.when(time, F.col("changed_at").try_cast("timestamp_ntz"))
    faults.append(fault("changed_at", "not a date and time", F.col("changed_at").isNotNull() & typed["changed_at"].isNull()))
    faults.append(fault("kind", f"more than {KIND_BYTES} bytes", F.octet_length("kind") > KIND_BYTES))
    rows = rows.select("line_no", "given", *[typed[c].alias(c) for c in LOG_COLUMNS],
                       F.array_compact(F.array(*faults)).alias("faults"))
    for column, ids in (("new_seller_id", sellers), ("old_seller_id", sellers), ("user_id", users), ("region_id", regions)):
        rows = with_known(rows, column, ids)
    rows = with_known(rows, "partner_id", partners, few=False)
    missing = [unknown("new_seller_id", "sellers"), unknown("old_seller_id", "sellers"), unknown("user_id", "users"),
               unknown("region_id", "sales regions"), unknown("partner_id", "partners")]
    rows = rows.select("line_no", *LOG_COLUMNS, "given",
                       F.concat("faults", F.array_compact(F.array(*missing))).alias("faults"))
    first = (rows.filter(F.size("faults") == 0).groupBy("id").agg(F.min("line_no").alias("line_no"))
             .select("line_no", F.lit(True).alias("_first")))
    repeated = fault("id", "on an earlier line", (F.size("faults") == 0) & F.col("_first").isNull())
    return (rows.join(first, "line_no", "left")
            .withColumn("faults", F.concat("faults", F.array_compact(F.array(repeated)))).drop("_first"))


def check_transfers(requests: DataFrame, sellers: DataFrame, regions: DataFrame, partners: DataFrame) -> DataFrame:
    """Transfer requests plus ``faults``: missing or unknown partner, seller or region, and values over their limits."""
    rows = with_known(with_known(requests, "new_seller_id", sellers), "region_id", regions)
    rows = with_known(rows, "partner_id", partners, few=False)
    faults = [fault("partner_id", "missing", F.col("partner_id").isNull()),
              fault("new_seller_id", "missing", F.col("new_seller_id").isNull()),
              unknown("partner_id", "partners"), unknown("new_seller_id", "sellers"), unknown("region_id", "sales regions"),
              fault("kind", f"more than {KIND_BYTES} bytes", F.octet_length("kind") > KIND_BYTES),
              fault("restore_code", "more than 10 digits", F.abs("restore_code") >= 10 ** LOG_DIGITS["restore_code"])]
    return rows.select(*requests.columns, F.array_compact(F.array(*faults)).alias("faults"))


def transfer_portfolio(portfolios: DataFrame, transfers: DataFrame, last_id: int, user_id: int) -> tuple[DataFrame, DataFrame]:
    """Carry out ``transfers`` in the order of their ``request_id`` (never negative).

    Returns the next portfolios and the log rows, numbered on from
    ``last_id``.  A partner moved several times has a log row for each move,
    each from the seller before.  A move to the seller who already has the
    partner isn't logged; a partner in no portfolio comes from no seller (NULL).
    """
    details = ["new_seller_id", "requested_at", "kind", "region_id", "restore_code"]
    moves = transfers.select("partner_id", "request_id", *details)
    start = (moves.select("partner_id").distinct().join(portfolios.select("partner_id"), "partner_id", "left_anti")
             .withColumn("new_seller_id", F.lit(None).cast("bigint"))
             .unionByName(portfolios.select("partner_id", F.col("seller_id").alias("new_seller_id")))
             .withColumn("request_id", F.lit(-1).cast("bigint")))
    held = with_next(start.unionByName(moves, allowMissingColumns=True), "partner_id", "request_id", details)
    after = held.filter(F.col("next_request_id").isNull()).select("partner_id", F.col("new_seller_id").alias("seller_id"))
    changed = held.filter(F.col("next_request_id").isNotNull() & ~F.col("new_seller_id").eqNullSafe(F.col("next_new_seller_id")))
    log = changed.select(
        F.col("next_request_id").alias("request_id"), F.col("next_requested_at").alias("changed_at"), "partner_id",
        F.col("next_new_seller_id").alias("new_seller_id"), F.lit(user_id).cast("bigint").alias("user_id"),
        F.col("new_seller_id").alias("old_seller_id"), F.col("next_kind").alias("kind"),
        F.col("next_region_id").alias("region_id"), F.col("next_restore_code").alias("restore_code"))
    numbered = number_sorted(log, [], [F.col("request_id")], "id").withColumn("id", F.col("id") + F.lit(last_id))
    return after, numbered.select(*LOG_COLUMNS)


def divide_portfolios(portfolios: DataFrame, sellers: DataFrame, lines: DataFrame) -> DataFrame:
    """New sellers for the partners of sellers who left, chosen among the active sellers of the same manager.

    A team's partners are dealt out in turn, from the highest revenue in
    ``lines`` to the lowest.  A seller's n-th partner then brings no more than
    the n-th of a seller served earlier and no less than that one's next, so
    two sellers differ by one partner's revenue at most.  Partners of teams
    without an active seller, or without a manager, get none (NULL).
    """
    left = bounded_broadcast(sellers.filter(F.col("is_active") != "S")
                             .select(F.col("seller_id").alias("old_seller_id"), "manager_id"))
    sold = lines.filter(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(sum_money(F.col("net")).alias("net"))
    team = Window.partitionBy("manager_id")
    takers = (sellers.filter((F.col("is_active") == "S") & (F.col("seller_id") != NO_SELLER) & F.col("manager_id").isNotNull())
              .select("manager_id", F.col("seller_id").alias("new_seller_id"),
                      F.row_number().over(team.orderBy("seller_id")).alias("turn"), F.count("*").over(team).alias("takers")))
    takers = bounded_broadcast(takers)
    orphans = (portfolios.select("partner_id", F.col("seller_id").alias("old_seller_id")).join(left, "old_seller_id")
               .join(sold, "partner_id", "left")
               .select("partner_id", "old_seller_id", "manager_id",
                       F.greatest(F.coalesce("net", F.lit(0)), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
                       F.coalesce("manager_id", F.lit(-1)).alias("_team")))
    ranked = number_sorted(orphans, ["_team"], [F.col("revenue").desc(), F.col("partner_id")], "_rank")
    sizes = takers.select("manager_id", "takers").distinct()
    return (ranked.join(sizes, "manager_id", "left")
            .withColumn("turn", (F.col("_rank") - 1) % F.col("takers") + 1)
            .join(takers.drop("takers"), ["manager_id", "turn"], "left")
            .select("partner_id", "old_seller_id", "manager_id", "revenue", "new_seller_id"))


def portfolio_review(portfolios: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller: partners held, partners who bought, their revenue, and the part that other sellers sold.

    Partners held by nobody form a row of their own, whose whole revenue was
    sold by others.
    """
    sold = (lines.filter(F.col("partner_id").isNotNull()).groupBy("partner_id", F.col("seller_id").alias("sold_by"))
            .agg(sum_money(F.col("net")).alias("net"), F.lit(True).alias("bought")))
    own = F.coalesce(F.col("sold_by") == F.col("seller_id"), F.lit(False))
    by_partner = (portfolios.select("partner_id", "seller_id").join(sold, "partner_id", "left")
                  .groupBy("seller_id", "partner_id")
                  .agg(F.max("bought").alias("bought"), F.sum("net").alias("net"), F.sum(F.when(~own, F.col("net"))).alias("other")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(SUM_TYPE)
    return by_partner.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("partners"), F.count("bought").alias("buying_partners"),
        total("net").alias("revenue"), total("other").alias("other_revenue"))


def holders_since(log: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Who held each partner from which day on: ``partner_id``, ``since`` (NULL: from the start) and ``holder_id``.

    The last transfer of a day decides it.  Before its first transfer a
    partner was held by that one's old seller; without any, its portfolio's
    seller has always held it.
    """
    dated = log.filter(F.col("partner_id").isNotNull() & F.col("changed_at").isNotNull())
    order = F.struct("changed_at", "id")
    later = (dated.groupBy("partner_id", F.to_date("changed_at").alias("since"))
             .agg(F.max_by("new_seller_id", order).alias("holder_id")))
    first = dated.groupBy("partner_id").agg(F.min_by("old_seller_id", order).alias("holder_id"))
    unmoved = (portfolios.select("partner_id", F.col("seller_id").alias("holder_id"))
               .join(first.select("partner_id"), "partner_id", "left_anti"))
    return later.unionByName(first.unionByName(unmoved).withColumn("since", F.lit(None).cast("date")))


def holder_revenue_by_month(lines: DataFrame, log: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Per month and holder: buying partners, their revenue, and the part the holder sold themself.

    Each line counts under the seller who held its partner that day; lines of
    partners without a holder form a row of their own.  Lines are summed by
    partner, day and seller first, so the days of one partner, however large,
    can be read in order by one task.
    """
    sold = (lines.filter(F.col("partner_id").isNotNull()).groupBy("partner_id", "day", "seller_id")
            .agg(sum_money(F.col("net")).alias("net"), F.lit(True).alias("sale")))
    held = holders_since(log, portfolios).select("partner_id", F.col("since").alias("day"), F.struct("holder_id").alias("holder"))
    so_far = Window.partitionBy("partner_id").orderBy(F.col("day").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = (sold.unionByName(held, allowMissingColumns=True)
                .withColumn("holder", F.last("holder", ignorenulls=True).over(so_far)).filter("sale")
                .select(F.trunc("day", "month").alias("month"), F.col("holder.holder_id").alias("holder_id"),
                        "partner_id", "seller_id", "net"))
    own = F.when(F.col("seller_id") == F.col("holder_id"), F.col("net"))
    by_partner = (credited.groupBy("month", "holder_id", "partner_id")
                  .agg(F.sum("net").alias("net"), F.sum(own).alias("own")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(SUM_TYPE)
    return by_partner.groupBy("month", "holder_id").agg(
        F.count(F.lit(1)).alias("partners"), total("net").alias("revenue"), total("own").alias("own_revenue"))
