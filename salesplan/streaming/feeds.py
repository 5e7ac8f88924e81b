"""Inputs that several streams share: combined file sources and the partners that invoices refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesplan.sources.tables import schema_of
from salesplan.streaming.store import BUCKETS, materialize, read_staged, stage_batch, touched_buckets

REFERENCE_COLUMNS = ("partner_id", "op_code", "op_version_at")


def combined_feed(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream over the tables at ``paths``, so that a micro-batch sees what is new in all of them.

    There is a struct column per table, and each row fills that of its own;
    :func:`arrived` takes them apart again.
    """
    rows = None
    for name, path in paths.items():
        reader = spark.readStream.schema(schema_of(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        own = F.struct(*schema_of(name).names)
        part = reader.parquet(path).select(*[(own if other == name else F.lit(None).cast(schema_of(other))).alias(other)
                                             for other in paths])
        rows = part if rows is None else rows.unionByName(part)
    return rows


def arrived(batch: DataFrame, name: str) -> DataFrame:
    """The rows of one table in a micro-batch of :func:`combined_feed`."""
    return batch.filter(F.col(name).isNotNull()).select(f"{name}.*")


class InvoiceReferences:
    """Which partners invoices refer to, under which operation versions, kept from new invoices alone.

    Each batch adds only what isn't known yet, in the buckets of its partners.
    Asking for a partner reads its bucket, never the invoices.
    """

    def __init__(self, path: str, buckets: int = BUCKETS):
        self.path, self.buckets = path, buckets
        self.schema = StructType([schema_of("invoices")[c] for c in REFERENCE_COLUMNS])

    def add(self, invoices: DataFrame, batch_id: int) -> DataFrame:
        """Take in a batch of invoices; returns the partners about whom it says something new."""
        seen = materialize(invoices.filter(F.col("partner_id").isNotNull()).select(*REFERENCE_COLUMNS).distinct())
        known = self.of(invoices.sparkSession, touched_buckets(seen, "partner_id", self.buckets), batch_id - 1)
        new = materialize(seen.join(known, list(REFERENCE_COLUMNS), "left_anti"))
        stage_batch(new, self.path, batch_id, "partner_id", self.buckets)
        return new.select("partner_id").distinct()

    def of(self, spark: SparkSession, buckets: list[int], up_to_batch: int) -> DataFrame:
        return read_staged(spark, self.path, self.schema, buckets, up_to_batch).drop("batch_id")
