"""Partner change rules applied as set operations over a change feed.

A change row carries ``change_seq`` (feed order), ``op`` (``I``, ``U``,
``D``), ``changed_at``, ``partner_id`` and the ``before``/``after`` images.
Each rule judges a change on the images it carries, so the whole feed is
processed at once: rejections are rows with a reason, the final state is the
last accepted change per partner, and the audit trail is the changed fields
ordered by ``(change_seq, field)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesplan.operators.succession import with_next
from salesplan.sources.dims import bounded_broadcast
from salesplan.sources.tables import AUDITED_ID_FIELDS, AUDITED_TEXT_FIELDS, PARTNER_FIELDS

PARTNER_COLUMNS = list(PARTNER_FIELDS) + ["last_change_seq", "last_changed_at"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """A redelivered change (same ``change_seq``) counts once."""
    return changes.dropDuplicates(["change_seq"])


def guard_flex_balance(changes: DataFrame, allow_negative: bool | Column = False, validate: bool = True,
                       bypass: bool = False) -> DataFrame:
    """Inserts and updates that push the discount balance below 0 and below its previous value.

    A NULL new balance is never rejected.  ``allow_negative`` is the site
    setting that permits negative balances; ``validate=False`` or
    ``bypass=True`` (maintenance mode) turn the guard off.
    """
    rows = distinct_changes(changes).filter(F.col("op").isin("I", "U"))
    new = F.col("after.flex_balance")
    old = F.coalesce(F.col("before.flex_balance"), F.lit(0).cast("decimal(15,2)"))
    allowed = allow_negative if isinstance(allow_negative, Column) else F.lit(bool(allow_negative))
    active = F.lit(bool(validate and not bypass))
    rejected = rows.filter(active & ~allowed & (new < 0) & (new < old))
    reason = F.format_string("partner %d: discount balance %s is below zero and below the previous %s",
                             F.col("partner_id"), new.cast("string"), old.cast("string"))
    return rejected.select("change_seq", "partner_id", F.col("before.flex_balance").alias("old_balance"),
                           new.alias("new_balance"), reason.alias("reason"))


def accepted_changes(changes: DataFrame, *rejected: DataFrame) -> DataFrame:
    """The distinct changes that no guard rejects."""
    rows = distinct_changes(changes)
    for part in rejected:
        rows = rows.join(part.select("change_seq"), "change_seq", "left_anti")
    return rows


def rejections(balance: DataFrame, deletes: DataFrame) -> DataFrame:
    """What both guards reject, each row with a reason that names the partner."""
    named = deletes.withColumn("reason", F.format_string("partner %d: delete refused, the partner is %s",
                                                         F.col("partner_id"), F.col("reason")))
    return balance.unionByName(named, allowMissingColumns=True)


def final_partners(accepted: DataFrame) -> DataFrame:
    """Partners present after applying accepted changes in ``change_seq`` order.

    The last change per partner decides: an insert or update leaves its after
    image, a delete removes the partner.  ``max`` over a struct keyed by
    ``change_seq`` is a partially aggregated reduction, so a partner with very
    many changes does not gather them in one task.
    """
    last = (accepted.groupBy("partner_id")
            .agg(F.max(F.struct("change_seq", "op", "changed_at", "after")).alias("_last")))
    present = last.filter(F.col("_last.op") != "D")
    fields = [F.col("partner_id")] + [F.col(f"_last.after.{f}").alias(f) for f in PARTNER_FIELDS[1:]]
    return present.select(*fields, F.col("_last.change_seq").alias("last_change_seq"),
                          F.col("_last.changed_at").alias("last_changed_at"))


def merge_partners(current: DataFrame, accepted: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Upsert a stored partner table with a batch of accepted changes.

    Stored rows enter as pseudo-updates at their ``last_change_seq``, and the
    ``deletes`` of earlier feeds (see :func:`last_deletes`) as deletes at
    theirs.  So the newest change per partner wins in whatever order the feeds
    arrive, and replaying one changes nothing.
    """
    image = F.struct(*[F.col(f) for f in PARTNER_FIELDS])
    stored = current.select("partner_id", F.col("last_change_seq").alias("change_seq"), F.lit("U").alias("op"),
                            F.col("last_changed_at").alias("changed_at"), image.alias("after"))
    feed = accepted.select("partner_id", "change_seq", "op", "changed_at", "after")
    if deletes is not None:
        feed = feed.unionByName(deletes.select("partner_id", "change_seq", F.lit("D").alias("op")), allowMissingColumns=True)
    return final_partners(stored.unionByName(feed))


def last_deletes(accepted: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The last accepted delete of each partner, ``earlier`` ones included, to be kept beside the partner table."""
    own = accepted.filter(F.col("op") == "D").select("partner_id", "change_seq")
    rows = own if earlier is None else own.unionByName(earlier.select("partner_id", "change_seq"))
    return rows.groupBy("partner_id").agg(F.max("change_seq").alias("change_seq"))


def flagged_partners_by(partners: DataFrame, *keys: str) -> DataFrame:
    """Partners that allow cuts (``allows_cut`` not NULL, not ``'N'``), counted per ``keys`` (or in all)."""
    flagged = F.when(F.col("allows_cut").isNotNull() & (F.col("allows_cut") != "N"), 1).otherwise(0)
    return partners.groupBy(*keys).agg(F.coalesce(F.sum(flagged), F.lit(0)).cast("bigint").alias("flagged_partners"))


def global_flag(counts: DataFrame) -> DataFrame:
    """The cut-check flag from partial counts of flagged partners: ``'S'`` when their total is positive."""
    total = counts.agg(F.coalesce(F.sum("flagged_partners"), F.lit(0)).cast("bigint").alias("flagged_partners"))
    return total.select(F.when(F.col("flagged_partners") > 0, "S").otherwise("N").alias("uses_cut_check"),
                        "flagged_partners")


def derive_global_flag(partners: DataFrame) -> DataFrame:
    """The cut-check flag: ``'S'`` when any partner allows cuts (not NULL, not ``'N'``), else ``'N'``."""
    return global_flag(flagged_partners_by(partners))


def fiscal_buyers(invoices: DataFrame, op_types: DataFrame) -> DataFrame:
    """Distinct partners with any invoice under an operation version that goes to the fiscal books.

    No date, status or code filter; versions that match no operation type do not count.
    """
    fiscal_ops = (op_types.filter(F.col("fiscal_book") != "N").select("op_code", "op_version_at").distinct())
    return (invoices.filter(F.col("partner_id").isNotNull())
            .join(bounded_broadcast(fiscal_ops), ["op_code", "op_version_at"], "left_semi")
            .select("partner_id").distinct())


def fiscal_partners(partner_ids: DataFrame, invoices: DataFrame, op_types: DataFrame,
                    buyers: DataFrame | None = None) -> DataFrame:
    """The ``partner_ids`` that are fiscally active (see :func:`fiscal_buyers`).

    ``buyers`` may be given precomputed, so a stream scans the invoices once
    rather than in every micro-batch.
    """
    if buyers is None:
        buyers = fiscal_buyers(invoices, op_types)
    return partner_ids.select("partner_id").distinct().join(buyers, "partner_id", "left_semi")


def _field_diffs() -> Column:
    """Array of (field_pos, field, old, new, changed) for the audited fields, in audit order."""
    items = []
    for pos, name in enumerate(AUDITED_TEXT_FIELDS, start=1):
        b, a = F.col(f"before.{name}"), F.col(f"after.{name}")
        changed = F.coalesce(b, F.lit("null")) != F.coalesce(a, F.lit("null"))
        items.append(F.struct(F.lit(pos).alias("field_pos"), F.lit(name).alias("field"),
                              b.alias("old_value"), a.alias("new_value"), changed.alias("changed")))
    for pos, name in enumerate(AUDITED_ID_FIELDS, start=len(AUDITED_TEXT_FIELDS) + 1):
        b, a = F.col(f"before.{name}"), F.col(f"after.{name}")
        changed = F.coalesce(b, F.lit(0)) != F.coalesce(a, F.lit(0))
        items.append(F.struct(F.lit(pos).alias("field_pos"), F.lit(name).alias("field"),
                              b.cast("string").alias("old_value"), a.cast("string").alias("new_value"),
                              changed.alias("changed")))
    return F.array(*items)


def audit_field_changes(accepted: DataFrame, fiscal: DataFrame, bypass: bool = False) -> DataFrame:
    """One row per accepted update of a fiscal partner and audited field that changed.

    Text fields compare with NULL as ``'null'`` and ids with NULL as 0, so
    NULL to ``'null'`` or NULL to 0 is no change.
    """
    updates = accepted.filter((F.col("op") == "U") & F.lit(not bypass)).join(fiscal, "partner_id", "left_semi")
    exploded = updates.select("change_seq", "partner_id", "changed_at", F.inline(_field_diffs()))
    return (exploded.filter("changed")
            .select("change_seq", "partner_id", F.col("field_pos").cast("int").alias("field_pos"), "field",
                    "old_value", "new_value", "changed_at"))


def partner_audit_trail(field_changes: DataFrame, stored_log: DataFrame | None = None) -> DataFrame:
    """Audit rows to log for the field changes, backdating old values missing from the log.

    Per changed field, in ``(change_seq, field_pos)`` order, an old candidate
    (logged one day before the change) precedes a new candidate.  Every new
    candidate is logged.  An old candidate is logged when its content is
    NULL, or when it is the first candidate of that partner with that content
    (whatever the field) and the stored log has no such content for the
    partner.  ``stored_log`` has ``partner_id`` and ``content``.
    """
    old = field_changes.select("partner_id", "change_seq", "field_pos", "field",
                               F.col("old_value").alias("content"),
                               (F.col("changed_at") - F.expr("INTERVAL 1 DAY")).alias("logged_at"),
                               F.lit("old").alias("kind"), F.lit(0).alias("_kind_pos"))
    new = field_changes.select("partner_id", "change_seq", "field_pos", "field",
                               F.col("new_value").alias("content"), F.col("changed_at").alias("logged_at"),
                               F.lit("new").alias("kind"), F.lit(1).alias("_kind_pos"))
    candidates = old.unionByName(new)
    # First candidate per (partner, content): a partially aggregated minimum of
    # the ordering key, joined back, so a partner with very many changes is not
    # gathered into one task the way a window over it would be.
    order = F.struct("change_seq", "field_pos", "_kind_pos")
    firsts = (candidates.filter(F.col("content").isNotNull())
              .groupBy("partner_id", "content").agg(F.min(order).alias("_first_key")))
    candidates = (candidates.join(firsts, ["partner_id", "content"], "left")
                  .withColumn("_first", F.coalesce(order == F.col("_first_key"), F.lit(False))))
    if stored_log is not None:
        known = (stored_log.filter(F.col("content").isNotNull()).select("partner_id", "content").distinct()
                 .withColumn("_known", F.lit(True)))
        candidates = candidates.join(known, ["partner_id", "content"], "left")
    else:
        candidates = candidates.withColumn("_known", F.lit(None).cast("boolean"))
    keep = ((F.col("kind") == "new") | F.col("content").isNull()
            | (F.col("_first") & F.col("_known").isNull()))
    return candidates.filter(keep).select("partner_id", "change_seq", "field", "content", "logged_at", "kind")


def partner_history(changes: DataFrame) -> DataFrame:
    """Versioned history: one row per insert or update with its validity interval.

    ``valid_to`` is the time of the partner's next change by ``change_seq``
    (any op); ``is_current`` marks a partner's last change when it is not a delete.
    The next change is found slice by slice of the feed, so a partner with a
    large share of all changes is not sorted in one task.
    """
    rows = with_next(distinct_changes(changes), "partner_id", "change_seq", ["changed_at"], prefix="_next_")
    rows = rows.withColumnRenamed("_next_changed_at", "valid_to").withColumnRenamed("_next_change_seq", "_next")
    return (rows.filter(F.col("op").isin("I", "U"))
            .select("partner_id", "change_seq", F.col("after.legal_name").alias("legal_name"),
                    F.col("after.tax_number").alias("tax_number"), F.col("after.city_id").alias("city_id"),
                    F.col("after.flex_balance").alias("flex_balance"), F.col("after.allows_cut").alias("allows_cut"),
                    F.col("changed_at").alias("valid_from"), "valid_to",
                    F.col("_next").isNull().alias("is_current")))


def duplicate_tax_numbers(partners: DataFrame) -> DataFrame:
    """Tax numbers shared by two or more partners once everything but digits is dropped."""
    digits = F.regexp_replace(F.col("tax_number"), r"[^0-9]", "")
    return (partners.select("partner_id", digits.alias("tax_digits"))
            .filter(F.col("tax_digits").isNotNull() & (F.length("tax_digits") > 0))
            .groupBy("tax_digits").agg(F.count(F.lit(1)).alias("partners"), F.min("partner_id").alias("first_partner_id"))
            .filter(F.col("partners") >= 2))


def guard_deletes(changes: DataFrame, referencing: list[DataFrame], protected: tuple[int, ...] = (0,),
                  bypass: bool = False) -> DataFrame:
    """Deletes to reject: the protected ids, or ids still referenced by another table.

    ``referencing`` are DataFrames with a ``partner_id`` column (e.g. invoices).
    """
    deletes = distinct_changes(changes).filter((F.col("op") == "D") & F.lit(not bypass))
    refs = None
    for df in referencing:
        ids = df.filter(F.col("partner_id").isNotNull()).select("partner_id").distinct()
        refs = ids if refs is None else refs.unionByName(ids)
    is_protected = F.col("partner_id").isin(list(protected))
    out = deletes.select("change_seq", "partner_id")
    if refs is not None:
        out = out.join(refs.distinct().withColumn("_ref", F.lit(True)), "partner_id", "left")
    else:
        out = out.withColumn("_ref", F.lit(None).cast("boolean"))
    reason = F.when(is_protected, "protected").when(F.col("_ref").isNotNull(), "referenced")
    return out.select("change_seq", "partner_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def deleted_partners(changes: DataFrame, rejected_deletes: DataFrame) -> DataFrame:
    """Partner ids with an accepted delete."""
    return (distinct_changes(changes).filter(F.col("op") == "D")
            .join(rejected_deletes.select("change_seq"), "change_seq", "left_anti")
            .select("partner_id").distinct())


def detach_sellers(sellers: DataFrame, deleted: DataFrame) -> DataFrame:
    """Sellers of deleted partners point to partner 0; everything else stays."""
    marked = sellers.join(deleted.select("partner_id", F.lit(True).alias("_gone")), "partner_id", "left")
    return marked.select("seller_id", "name", "manager_id", "is_active",
                         F.when(F.col("_gone").isNotNull(), F.lit(0).cast("bigint"))
                         .otherwise(F.col("partner_id")).alias("partner_id"),
                         "portfolio_note")


def cascade_delete(children: dict[str, tuple[DataFrame, str]], deleted: DataFrame,
                   typed: dict[str, tuple[DataFrame, str, str]] | None = None,
                   owner_type: str = "P") -> dict[str, DataFrame]:
    """Remove the deleted ids' rows from child tables.

    ``children`` maps a name to ``(table, key column)``; ``typed`` maps a
    name to ``(table, owner-type column, owner-id column)`` whose rows go only
    when the owner type is ``owner_type``.  Returns the next state of each.
    """
    ids = deleted.select(F.col(deleted.columns[0]).alias("_id")).distinct()
    out = {}
    for name, (table, key) in children.items():
        out[name] = table.join(ids, table[key] == ids["_id"], "left_anti")
    for name, (table, type_col, id_col) in (typed or {}).items():
        match = (table[type_col] == F.lit(owner_type)) & (table[id_col] == ids["_id"])
        out[name] = table.join(ids, match, "left_anti")
    return out
