"""Customer surveys and contracts: a survey needs a contract, and stamps every contract of its partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_surveys(surveys: DataFrame, contracts: DataFrame) -> DataFrame:
    """Surveys to reject: their partner is NULL or has no contract, with a reason naming the partner."""
    with_contract = contracts.filter(F.col("partner_id").isNotNull()).select("partner_id").distinct()
    rejected = (surveys.join(with_contract.withColumn("_has", F.lit(True)), "partner_id", "left")
                .filter(F.col("_has").isNull()))
    reason = F.when(F.col("partner_id").isNull(), F.lit("survey without partner")).otherwise(
        F.format_string("partner %d has no contract", F.col("partner_id")))
    return rejected.select("survey_id", "partner_id", reason.alias("reason"))


def stamp_contracts(contracts: DataFrame, surveys: DataFrame) -> DataFrame:
    """Every contract, with ``surveyed_at`` set to the time of its partner's latest accepted survey.

    Surveys apply in ``survey_id`` order, so the last one wins; contracts of
    partners without a survey keep their value.
    """
    latest = (surveys.filter(F.col("partner_id").isNotNull())
              .groupBy("partner_id").agg(F.max_by("surveyed_at", "survey_id").alias("_stamp"),
                                         F.lit(True).alias("_surveyed")))
    joined = contracts.join(latest, "partner_id", "left")
    return joined.select(*[F.when(F.col("_surveyed").isNotNull(), F.col("_stamp")).otherwise(F.col(c)).alias(c)
                           if c == "surveyed_at" else F.col(c) for c in contracts.columns])
