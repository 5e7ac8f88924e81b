"""Carry partner deletes through to every table that refers to the partner, as deletes and records arrive.

One delete touches tables with keys of their own: the partner's records and
owned files and its portfolio go, and its sellers point to partner 0.  A record
may come before or after the delete, and an invoice that comes later still
forbids it, so each micro-batch decides anew about the partners it names from
all that is staged for them.

What a delete does is kept as a table of row keys (``effects``).  The large
tables themselves are never rewritten for it: :meth:`PartnerDeletes.current`
reads them without these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesplan.operators import partners
from salesplan.sources.tables import declared
from salesplan.streaming.feeds import InvoiceReferences, arrived, combined_feed
from salesplan.streaming.store import (
    BUCKETS, finish_replacement, materialize, read_keyed, read_staged, stage_batch, touched_buckets, upsert_by_key,
)

#: Records that go with their partner, and files that go if they are filed under one (owner type ``P``).
PARTNER_SOURCES = ("contacts", "visits", "units")
OWNED_SOURCES = ("attachments", "images")
FEEDS = ("requests", "partner_changes", "records", "invoices")
ASKED = "partner_id bigint"
OWNED = "row_id bigint, partner_id bigint"
DECISIONS = "partner_id bigint, reason string, bucket int"
EFFECTS = "table_name string, row_key bigint, partner_id bigint, bucket int"


def owning_partner() -> Column:
    """The partner whose delete removes a record; NULL if none does."""
    return (F.when(F.col("source").isin(*PARTNER_SOURCES), F.col("partner_id"))
            .when(F.col("source").isin(*OWNED_SOURCES) & (F.col("owner_type") == "P"), F.col("owner_id")))


class PartnerDeletes:
    """``foreachBatch`` handler that keeps the decision on each delete and its effects under ``state_dir``."""

    def __init__(self, sellers: DataFrame, portfolios: DataFrame, state_dir: str, buckets: int = BUCKETS,
                 protected: tuple[int, ...] = (0,)):
        self.sellers, self.portfolios = sellers, portfolios
        self.state_dir, self.buckets, self.protected = state_dir.rstrip("/"), buckets, protected
        self.references = InvoiceReferences(self.path("references"), buckets)

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        requested = F.when(F.col("requests.action") == "partner_delete", F.col("requests.partner_id"))
        deleted = F.when(F.col("partner_changes.op") == "D", F.col("partner_changes.partner_id"))
        # The few columns that count are stored, as every other use of the batch would read all of its tables again.
        named = materialize(batch.select("requests", "partner_changes", "records.*")
                            .select(F.coalesce(requested, deleted).alias("asked"), "row_id",
                                    owning_partner().alias("partner_id"))
                            .filter("asked is not null or partner_id is not null"))
        asked = named.filter("asked is not null").select(F.col("asked").alias("partner_id")).distinct()
        owned = named.filter("partner_id is not null").select("row_id", "partner_id")
        stage_batch(asked, self.path("asked_deletes"), batch_id, "partner_id", self.buckets)
        stage_batch(owned, self.path("owned_records"), batch_id, "partner_id", self.buckets)
        referenced = self.references.add(arrived(batch, "invoices"), batch_id)

        touched = materialize(asked.union(owned.select("partner_id")).union(referenced).distinct())
        due = self._staged("asked_deletes", ASKED, touched_buckets(touched, "partner_id", self.buckets), batch_id, spark)
        due = materialize(due.join(touched, "partner_id", "left_semi").distinct())
        self._decide(due, batch_id)

    def _staged(self, name: str, schema: str, buckets: list[int], batch_id: int, spark: SparkSession) -> DataFrame:
        return read_staged(spark, self.path(name), declared(schema), buckets, batch_id).drop("batch_id")

    def _decide(self, due: DataFrame, batch_id: int) -> None:
        """Judge the deletes of the ``due`` partners and replace their decisions and effects."""
        spark, buckets = due.sparkSession, touched_buckets(due, "partner_id", self.buckets)
        if not buckets:
            return
        changes = due.select(F.col("partner_id").alias("change_seq"), F.lit("D").alias("op"), "partner_id")
        refused = partners.guard_deletes(changes, [self.references.of(spark, buckets, batch_id)], self.protected)
        decisions = materialize(due.join(refused.select("partner_id", "reason"), "partner_id", "left"))
        gone = decisions.filter("reason is null").select("partner_id")
        records = self._staged("owned_records", OWNED, buckets, batch_id, spark).distinct()

        def effects(table: str, rows: DataFrame, key: str) -> DataFrame:
            return (rows.join(gone, "partner_id", "left_semi")
                    .select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "partner_id"))

        fresh = (effects("records", records, "row_id").union(effects("portfolios", self.portfolios, "partner_id"))
                 .union(effects("sellers", self.sellers, "seller_id")))
        upsert_by_key(spark, self.path("effects"), fresh, due, "partner_id", declared(EFFECTS), self.buckets, buckets)
        upsert_by_key(spark, self.path("decisions"), decisions, due, "partner_id", declared(DECISIONS), self.buckets, buckets)

    def effects(self, spark: SparkSession) -> DataFrame:
        """Each row removed or changed because of a deleted partner."""
        return read_keyed(spark, self.path("effects"), declared(EFFECTS), "partner_id").drop("bucket")

    def refused(self, spark: SparkSession) -> DataFrame:
        """The deletes that aren't carried out, with a reason that names the partner."""
        rows = read_keyed(spark, self.path("decisions"), declared(DECISIONS), "partner_id").filter("reason is not null")
        return rows.select("partner_id", F.format_string("partner %d: delete refused, the partner is %s", "partner_id",
                                                         "reason").alias("reason"))

    def current(self, name: str, table: DataFrame) -> DataFrame:
        """``table`` as it is after the deletes: ``partners``, ``sellers``, ``portfolios`` or ``records``."""
        spark = table.sparkSession
        if name in ("partners", "sellers"):
            gone = (read_keyed(spark, self.path("decisions"), declared(DECISIONS), "partner_id").filter("reason is null")
                    .select("partner_id"))
            return partners.detach_sellers(table, gone) if name == "sellers" else table.join(gone, "partner_id", "left_anti")
        key = {"portfolios": "partner_id", "records": "row_id"}[name]
        removed = self.effects(spark).filter(F.col("table_name") == name).select(F.col("row_key").alias(key))
        return table.join(removed, key, "left_anti").select(*table.columns)


def start_partner_deletes(spark: SparkSession, paths: dict[str, str], sellers: DataFrame, portfolios: DataFrame,
                          state_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True,
                          buckets: int = BUCKETS, protected: tuple[int, ...] = (0,)) -> tuple[StreamingQuery, PartnerDeletes]:
    """Start the stream over the files at ``paths`` (one for each of ``FEEDS``)."""
    deletes = PartnerDeletes(sellers, portfolios, state_dir, buckets, protected)
    for name in ("effects", "decisions"):
        finish_replacement(spark, deletes.path(name))
    writer = (combined_feed(spark, {name: paths[name] for name in FEEDS}, max_files_per_trigger).writeStream
              .foreachBatch(deletes).option("checkpointLocation", deletes.path("_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), deletes
