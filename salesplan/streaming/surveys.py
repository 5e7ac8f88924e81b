"""Check surveys against contracts and stamp the contracts, as both arrive in any order.

A survey needs a contract of its partner, which may arrive much later; until
then it is listed as waiting.  Two things are remembered about each partner:
its contracts and the time of its latest survey.  Both are kept as maxima, so a
replayed batch or a repeated row changes nothing, and a batch reads and
rewrites only the buckets of its own partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesplan.sources.tables import declared, schema_of
from salesplan.streaming.store import (
    BUCKETS, finish_replacement, read_buckets, read_keyed, read_or_empty, stage_batch, touched_buckets, upsert_by_key,
)

COLUMNS = ("row_id", "partner_id", "surveyed_at")
ROWS = "row_id bigint, partner_id bigint, surveyed_at timestamp_ntz"
CONTRACTS = "row_id bigint, partner_id bigint, surveyed_at timestamp_ntz, bucket int"
LATEST = "partner_id bigint, surveyed_at timestamp_ntz, bucket int"


class SurveyCheck:
    """``foreachBatch`` handler that keeps contracts, surveys and the latest survey times under ``state_dir``."""

    def __init__(self, state_dir: str, buckets: int = BUCKETS):
        self.state_dir, self.buckets = state_dir.rstrip("/"), buckets

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        surveys, contracts = (batch.filter(F.col("source") == source).select(*COLUMNS) for source in ("surveys", "contracts"))
        stage_batch(surveys, self.path("surveys"), batch_id)
        stage_batch(contracts.filter("partner_id is null"), self.path("contracts_without_partner"), batch_id)

        touched = surveys.union(contracts).filter("partner_id is not null").select("partner_id").distinct()
        buckets = touched_buckets(touched, "partner_id", self.buckets)
        if not buckets:
            return

        def with_stored(name: str, schema: str, fresh: DataFrame) -> DataFrame:
            stored = read_buckets(spark, self.path(name), declared(schema), buckets).join(touched, "partner_id", "left_semi")
            return stored.drop("bucket").unionByName(fresh.filter("partner_id is not null").select(stored.drop("bucket").columns))

        latest = with_stored("latest_surveys", LATEST, surveys).groupBy("partner_id").agg(F.max("surveyed_at").alias("surveyed_at"))
        upsert_by_key(spark, self.path("latest_surveys"), latest, touched, "partner_id", declared(LATEST), self.buckets, buckets)
        latest = (read_buckets(spark, self.path("latest_surveys"), declared(LATEST), buckets)
                  .select("partner_id", F.col("surveyed_at").alias("latest")))
        own = with_stored("contracts", CONTRACTS, contracts).groupBy("row_id", "partner_id").agg(
            F.max("surveyed_at").alias("surveyed_at"))
        stamped = own.join(latest, "partner_id", "left").select(
            "row_id", "partner_id", F.greatest("surveyed_at", "latest").alias("surveyed_at"))
        upsert_by_key(spark, self.path("contracts"), stamped, touched, "partner_id", declared(CONTRACTS), self.buckets, buckets)

    def contracts(self, spark: SparkSession) -> DataFrame:
        """Every contract with the time of its partner's latest survey, or its own if that is later."""
        without = read_or_empty(spark, self.path("contracts_without_partner"), declared(ROWS)).select(*COLUMNS).distinct()
        return read_keyed(spark, self.path("contracts"), declared(CONTRACTS), "partner_id").select(*COLUMNS).union(without)

    def surveys(self, spark: SparkSession) -> DataFrame:
        """Every survey, and whether it is ``rejected``, having no contract so far."""
        signed = (read_keyed(spark, self.path("contracts"), declared(CONTRACTS), "partner_id").select("partner_id").distinct()
                  .withColumn("signed", F.lit(True)))
        given = read_or_empty(spark, self.path("surveys"), declared(ROWS)).select(*COLUMNS).distinct()
        return given.join(signed, "partner_id", "left").select(*COLUMNS, F.col("signed").isNull().alias("rejected"))

    def waiting(self, spark: SparkSession) -> DataFrame:
        """Surveys that still have no contract."""
        return self.surveys(spark).filter("rejected").drop("rejected")


def start_survey_check(spark: SparkSession, records_path: str, state_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, buckets: int = BUCKETS) -> tuple[StreamingQuery, SurveyCheck]:
    """Start the stream over the record files at ``records_path``."""
    check = SurveyCheck(state_dir, buckets)
    for name in ("latest_surveys", "contracts"):
        finish_replacement(spark, check.path(name))
    reader = spark.readStream.schema(schema_of("records"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(records_path).writeStream.foreachBatch(check)
              .option("checkpointLocation", check.path("_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), check
