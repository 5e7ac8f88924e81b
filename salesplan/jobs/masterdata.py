"""Jobs for partner change rules, sessions and table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesplan.config import PlanningRun
from salesplan.jobs.inputs import JobInputs
from salesplan.operators import checks, partners, sessions
from salesplan.streaming.store import append_new, read_or_empty, read_to_update, replace_table


# ---- partners -------------------------------------------------------------------------------

def _partner_state(j: JobInputs):
    changes = j.t.partner_changes
    balance = partners.guard_flex_balance(changes)
    deletes = partners.guard_deletes(changes, [j.t.invoices], j.rules.protected_ids)
    return changes, partners.rejections(balance, deletes), partners.accepted_changes(changes, balance, deletes)


def guard_flex_balance(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Partner inserts and updates rejected for pushing the discount balance below zero."""
    return partners.guard_flex_balance(JobInputs(spark, tables_dir, run).t.partner_changes)


def apply_partner_changes(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """The partner master after merging the change feed, rejected changes left out.

    With ``out_dir`` the partner table is upserted there and returned, and the
    rejected changes are kept beside it, those of earlier feeds too, each as it
    was judged last.  The last delete of each partner is also kept, so feeds may
    arrive in any order and a rerun changes nothing.
    """
    j = JobInputs(spark, tables_dir, run)
    changes, rejected, accepted = _partner_state(j)
    final = partners.final_partners(accepted)
    if out_dir:
        deletes = partners.last_deletes(accepted)
        deletes = partners.last_deletes(accepted, read_to_update(spark, f"{out_dir}/partner_deletes", deletes.schema))
        replace_table(spark, deletes, f"{out_dir}/partner_deletes")
        deletes = spark.read.parquet(f"{out_dir}/partner_deletes")
        stored = read_to_update(spark, f"{out_dir}/partners", final.schema)
        replace_table(spark, partners.merge_partners(stored, accepted, deletes), f"{out_dir}/partners")
        earlier = read_to_update(spark, f"{out_dir}/partner_rejections", rejected.schema)
        earlier = earlier.join(changes.select("change_seq").distinct(), "change_seq", "left_anti")
        replace_table(spark, earlier.unionByName(rejected), f"{out_dir}/partner_rejections")
        return spark.read.parquet(f"{out_dir}/partners")
    return final


def derive_global_flag(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """The global cut-check flag derived from the partner state after all changes."""
    _, _, accepted = _partner_state(JobInputs(spark, tables_dir, run))
    return partners.derive_global_flag(partners.final_partners(accepted))


def duplicate_tax_numbers(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Current partners sharing a tax number once punctuation and spacing are ignored."""
    _, _, accepted = _partner_state(JobInputs(spark, tables_dir, run))
    return partners.duplicate_tax_numbers(partners.final_partners(accepted))


def fiscal_partners(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Partners of the change feed with any invoice under a fiscal-book operation version."""
    j = JobInputs(spark, tables_dir, run)
    return partners.fiscal_partners(j.t.partner_changes, j.t.invoices, j.t.operation_types)


def audit_field_changes(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per accepted update of a fiscally active partner, one row per audited field that changed."""
    j = JobInputs(spark, tables_dir, run)
    changes, _, accepted = _partner_state(j)
    fiscal = partners.fiscal_partners(changes, j.t.invoices, j.t.operation_types)
    return partners.audit_field_changes(accepted, fiscal)


def partner_audit_trail(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """The field-level audit log of partner updates, with backdated old values missing from the log.

    With ``out_dir`` the rows are appended to the audit log stored there; a
    rerun appends nothing twice.
    """
    j = JobInputs(spark, tables_dir, run)
    changes, _, accepted = _partner_state(j)
    fiscal = partners.fiscal_partners(changes, j.t.invoices, j.t.operation_types)
    fields = partners.audit_field_changes(accepted, fiscal)
    if not out_dir:
        return partners.partner_audit_trail(fields)
    path = f"{out_dir}/audit_log"
    trail = partners.partner_audit_trail(fields)
    trail = partners.partner_audit_trail(fields, read_or_empty(spark, path, trail.schema))
    append_new(spark, trail, path, ["change_seq", "field", "kind"])
    return spark.read.parquet(path)


def partner_history(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Versioned history of each partner from the change feed, with validity intervals."""
    return partners.partner_history(JobInputs(spark, tables_dir, run).t.partner_changes)


def guard_deletes(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Partner deletes rejected because the partner is protected or still referenced by invoices."""
    j = JobInputs(spark, tables_dir, run)
    return partners.guard_deletes(j.t.partner_changes, [j.t.invoices], j.rules.protected_ids)


def detach_sellers(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Every seller, pointing to partner 0 where its partner was deleted; with ``out_dir`` written there."""
    j = JobInputs(spark, tables_dir, run)
    rejected = partners.guard_deletes(j.t.partner_changes, [j.t.invoices], j.rules.protected_ids)
    detached = partners.detach_sellers(j.t.sellers, partners.deleted_partners(j.t.partner_changes, rejected))
    if out_dir:
        replace_table(spark, detached, f"{out_dir}/sellers")
        return spark.read.parquet(f"{out_dir}/sellers")
    return detached


# ---- sessions -------------------------------------------------------------------------------

def close_duplicate_sessions(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Every session, with duplicate recent open logins closed at the run's clock.

    With ``out_dir`` the updated table and the number of closed sessions are written there.
    """
    j = JobInputs(spark, tables_dir, run)
    marked = sessions.close_duplicate_sessions(j.t.sessions, j.run.sessions_as_of)
    if out_dir:
        marked.drop("_closed").write.mode("overwrite").parquet(f"{out_dir}/sessions")
        sessions.closed_count(marked).write.mode("overwrite").parquet(f"{out_dir}/sessions_closed")
    return marked.drop("_closed")


def open_sessions(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Sessions still open that logged in during the last day or later."""
    j = JobInputs(spark, tables_dir, run)
    return sessions.open_sessions(j.t.sessions, j.run.sessions_as_of)


def user_login_activity(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Per user and month: logins, active days, open sessions, closed hours and bad sessions."""
    return sessions.user_login_activity(JobInputs(spark, tables_dir, run).t.sessions)


# ---- checks ---------------------------------------------------------------------------------

def check_plan_keys(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Groups listed more than once in a plan, and sellers listed more than once in a roster."""
    t = JobInputs(spark, tables_dir, run).t
    return (checks.repeated_keys(t.plan_groups, ["plan_id", "group_id"], "plan_groups", "group_id")
            .unionByName(checks.repeated_keys(t.plan_sellers, ["plan_id", "seller_id"], "plan_sellers", "seller_id")))


def check_byte_limits(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Sellers whose portfolio note is longer than its declared byte limit."""
    j = JobInputs(spark, tables_dir, run)
    return checks.over_byte_limit(j.t.sellers, "seller_id", "portfolio_note", j.rules.portfolio_note_bytes)


def check_references(spark: SparkSession, tables_dir: str, run: PlanningRun | None = None) -> DataFrame:
    """Referenced ids missing from the table they point to, per reference, with referencing row counts."""
    t = JobInputs(spark, tables_dir, run).t
    R = checks.Reference
    version_label = F.concat_ws(" ", F.col("op_code").cast("string"),
                                F.date_format("op_version_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    refs = [
        R("invoice_items.invoice_id", t.invoice_items, ("invoice_id",), t.invoices, ("invoice_id",)),
        R("invoice_items.product_id", t.invoice_items, ("product_id",), t.products, ("product_id",)),
        R("invoices.seller_id", t.invoices, ("seller_id",), t.sellers, ("seller_id",)),
        R("invoices.partner_id", t.invoices, ("partner_id",), t.partner_changes, ("partner_id",)),
        R("invoices.op_version", t.invoices, ("op_code", "op_version_at"), t.operation_types,
          ("op_code", "op_version_at"), version_label),
        R("products.leaf_id", t.products, ("leaf_id",), t.product_groups, ("group_id",)),
        R("product_groups.parent_id", t.product_groups, ("parent_id",), t.product_groups, ("group_id",)),
        R("plan_groups.group_id", t.plan_groups, ("group_id",), t.product_groups, ("group_id",)),
        R("plan_sellers.seller_id", t.plan_sellers, ("seller_id",), t.sellers, ("seller_id",)),
        R("users.seller_id", t.users, ("seller_id",), t.sellers, ("seller_id",)),
        R("sessions.user_id", t.sessions, ("user_id",), t.users, ("user_id",)),
    ]
    return checks.check_foreign_keys(refs)
