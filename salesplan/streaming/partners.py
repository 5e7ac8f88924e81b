"""Apply partner change rules as the change feed arrives.

Each micro-batch stages its changes, then recomputes, for the partners it
touched, the guard, the final partner row, the audit trail and the rejected
changes from every staged change of those partners.  Changes are thus
applied in ``change_seq`` order however late they arrive, a redelivered
change counts once, and a replayed batch rewrites the same rows.  Invoices
are read as a stream too, of which only the partners and operation versions
are kept, so no batch scans invoices that came before.

Staged changes and every kept table are partitioned by the bucket of the
partner id, so a batch reads and rewrites only the buckets of the partners
it touched.  The cut-check flag comes from a count of flagged partners per
bucket, of which a batch recounts only its own buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from salesplan.operators import partners
from salesplan.sources.tables import schema_of
from salesplan.streaming.feeds import InvoiceReferences, arrived, combined_feed
from salesplan.streaming.store import (
    BUCKETS, finish_replacement, materialize, read_buckets, read_keyed, read_or_empty, read_staged,
    replace_partitions, replace_table, stage_batch, touched_buckets, upsert_by_key,
)

TABLES = ("partners", "rejected_changes", "audit_log", "flagged_counts", "global_flags")


class PartnerChangeUpdater:
    """``foreachBatch`` handler keeping partners, rejections, audit log and the cut-check flag."""

    def __init__(self, op_types: DataFrame, state_dir: str, buckets: int = BUCKETS, protected: tuple[int, ...] = (0,)):
        self.op_types = op_types
        self.state_dir = state_dir.rstrip("/")
        self.buckets = buckets
        self.protected = protected
        self.references = InvoiceReferences(self.path("references"), buckets)

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = arrived(batch, "partner_changes")
        stage_batch(changes, self.path("staged_changes"), batch_id, "partner_id", self.buckets)
        # A first invoice can forbid a delete or make a partner fiscal, so its partner is judged again.
        referenced = self.references.add(arrived(batch, "invoices"), batch_id)
        touched = materialize(changes.select("partner_id").union(referenced).distinct())
        buckets = touched_buckets(touched, "partner_id", self.buckets)
        if not buckets:
            return
        staged = (read_staged(spark, self.path("staged_changes"), schema_of("partner_changes"), buckets, batch_id)
                  .drop("batch_id").join(touched, "partner_id", "left_semi"))
        invoices = self.references.of(spark, buckets, batch_id)
        balance = partners.guard_flex_balance(staged)
        deletes = partners.guard_deletes(staged, [invoices], self.protected)
        rejected = partners.rejections(balance, deletes)
        accepted = partners.accepted_changes(staged, balance, deletes)
        final = partners.final_partners(accepted)
        upsert_by_key(spark, self.path("partners"), final, touched, "partner_id", final.schema,
                      self.buckets, buckets)
        upsert_by_key(spark, self.path("rejected_changes"), rejected, touched, "partner_id", rejected.schema,
                      self.buckets, buckets)
        fiscal = partners.fiscal_partners(touched, invoices, self.op_types)
        trail = partners.partner_audit_trail(partners.audit_field_changes(accepted, fiscal))
        # An earlier change that arrives late alters which old values are logged, so the partner's rows are replaced.
        upsert_by_key(spark, self.path("audit_log"), trail, touched, "partner_id", trail.schema, self.buckets, buckets)
        # Recount the flagged partners of the touched buckets (one row each, zero when none is left).
        kept = read_buckets(spark, self.path("partners"), partners_schema(), buckets).filter(
            F.col("partner_id").isNotNull())
        counts = (spark.createDataFrame([(b,) for b in buckets], "bucket int")
                  .join(partners.flagged_partners_by(kept, "bucket"), "bucket", "left")
                  .select(F.coalesce(F.col("flagged_partners"), F.lit(0)).cast("bigint").alias("flagged_partners"),
                          "bucket"))
        replace_partitions(counts, self.path("flagged_counts"), "bucket")
        counted = read_or_empty(spark, self.path("flagged_counts"), counts_schema())
        replace_table(spark, partners.global_flag(counted), self.path("global_flags"))


def start_partner_stream(spark: SparkSession, changes_path: str, invoices_path: str, op_types: DataFrame,
                         state_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, buckets: int = BUCKETS) -> tuple[StreamingQuery, PartnerChangeUpdater]:
    updater = PartnerChangeUpdater(op_types, state_dir, buckets)
    for name in TABLES:
        finish_replacement(spark, updater.path(name))
    feed = combined_feed(spark, {"partner_changes": changes_path, "invoices": invoices_path}, max_files_per_trigger)
    writer = (feed.writeStream.foreachBatch(updater)
              .option("checkpointLocation", updater.path("_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), updater


def partners_schema() -> StructType:
    image = schema_of("partner_changes")["after"].dataType
    fields = list(image.fields) + [StructField("last_change_seq", LongType()),
                                   StructField("last_changed_at", TimestampNTZType()),
                                   StructField("bucket", IntegerType())]
    return StructType(fields)


def counts_schema() -> StructType:
    return StructType([StructField("flagged_partners", LongType()), StructField("bucket", IntegerType())])


def current_partners(spark: SparkSession, state_dir: str) -> DataFrame:
    """The partner table the stream maintains under ``state_dir``."""
    return (read_keyed(spark, f"{state_dir.rstrip('/')}/partners", partners_schema(), "partner_id")
            .select(*partners.PARTNER_COLUMNS))
