"""Keep the sales fact and daily company revenue current from streams of headers and lines.

Headers and lines arrive as two file streams, unioned into one stream of
tagged rows so that each micro-batch sees both.  A line may arrive before or
after its header, repeatedly, or months late: each batch recomputes the fact
rows of the invoices it touched from all their staged headers and lines, and
replaces those invoices in the fact, which is split by billing month and then
by invoice, so new invoices leave the files of other months alone.  The daily
revenue table then moves by the difference those invoices make.  Late rows
are never dropped: there is no lateness limit, only keyed recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesplan.config import SiteRules
from salesplan.sources.fact import FACT_COLUMNS, sales_lines
from salesplan.sources.tables import schema_of
from salesplan.streaming.store import (
    BUCKETS, bucket_of, computed_once, finish_replacement, materialize, read_batch_keys, read_keyed, read_or_empty,
    read_staged, replace_partitions, stage_batch, touched_buckets,
)

#: Billing months among which the buckets of the fact are shared out.
MONTHS = 36


def _header() -> StructType:
    return schema_of("invoices")


def _line() -> StructType:
    return schema_of("invoice_items")


def _tagged(stream: DataFrame, kind: str, own: StructType, other: StructType) -> DataFrame:
    cols = [F.lit(kind).alias("kind")]
    for f in own.fields:
        cols.append(F.col(f.name))
    for f in other.fields:
        if f.name not in own.names:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return stream.select(*cols)


def tagged_stream(spark: SparkSession, invoices_path: str, items_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of headers (``kind='h'``) and lines (``kind='l'``) with the union of their columns."""
    def read(path, schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)
    heads = _tagged(read(invoices_path, _header()), "h", _header(), _line())
    lines = _tagged(read(items_path, _line()), "l", _line(), _header())
    return heads.unionByName(lines.select(*heads.columns))


class SalesFactUpdater:
    """``foreachBatch`` handler that maintains the fact (and optionally daily revenue) under ``state_dir``.

    Staged input is partitioned by the bucket of the invoice id (``buckets`` of
    them, see :func:`salesplan.streaming.store.bucket_count`), the fact by
    billing month and bucket.  A batch rewrites only the months that the
    invoices it touched are or were billed in.
    The daily table is moved by the exact difference those invoices make: their
    fact rows recomputed from the input staged before this batch, against the
    rows recomputed with it.  Each daily row records the last batch applied to
    it, so a replayed batch does not apply twice.
    """

    def __init__(self, op_types: DataFrame, products: DataFrame, state_dir: str, rules: SiteRules = SiteRules(),
                 with_daily: bool = False, buckets: int = BUCKETS):
        self.op_types = op_types
        self.products = products
        self.state_dir = state_dir.rstrip("/")
        self.rules = rules
        self.with_daily = with_daily
        self.buckets = buckets

    @property
    def fact_path(self) -> str:
        return f"{self.state_dir}/fact"

    @property
    def daily_path(self) -> str:
        return f"{self.state_dir}/daily_company_revenue"

    def fact(self, spark: SparkSession) -> DataFrame:
        """The maintained fact (empty until a qualifying line has arrived)."""
        return read_keyed(spark, self.fact_path, fact_schema(), "invoice_id").select(*FACT_COLUMNS)

    def daily(self, spark: SparkSession) -> DataFrame:
        """The maintained daily revenue per company (days whose lines all went away are left out)."""
        stored = read_or_empty(spark, self.daily_path, daily_schema())
        return stored.filter(F.col("lines") > 0).select(
            "day", "company_id", F.when(F.col("valued") > 0, F.col("net")).alias("net"), "lines")

    def staged(self, spark: SparkSession, buckets: list[int], up_to_batch: int) -> tuple[DataFrame, DataFrame]:
        """Staged headers (latest version per invoice) and lines of ``buckets``, batches ``<= up_to_batch``."""
        heads = read_staged(spark, f"{self.state_dir}/staged_invoices", _header(), buckets, up_to_batch)
        lines = read_staged(spark, f"{self.state_dir}/staged_items", _line(), buckets, up_to_batch)
        # A header delivered again replaces the earlier one: the latest change counts, then the latest delivery.
        rest = [c for c in _header().names if c != "invoice_id"]
        latest = heads.groupBy("invoice_id").agg(
            F.max(F.struct("changed_at", "batch_id", F.struct(*rest).alias("h")))["h"].alias("_h"))
        heads = latest.select("invoice_id", *[F.col(f"_h.{c}").alias(c) for c in rest])
        return heads, lines.drop("batch_id")

    def fact_rows(self, spark: SparkSession, touched: DataFrame, buckets: list[int], up_to_batch: int) -> DataFrame:
        """Fact rows of the ``touched`` invoices from the input staged up to ``up_to_batch``."""
        heads, lines = self.staged(spark, buckets, up_to_batch)
        return sales_lines(heads.join(touched, "invoice_id", "left_semi"),
                           lines.join(touched, "invoice_id", "left_semi"),
                           self.op_types, self.products, self.rules)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stage_batch(batch.filter(F.col("kind") == "h").select(*_header().names),
                    f"{self.state_dir}/staged_invoices", batch_id, "invoice_id", self.buckets)
        stage_batch(batch.filter(F.col("kind") == "l").select(*_line().names),
                    f"{self.state_dir}/staged_items", batch_id, "invoice_id", self.buckets)
        staged = [read_batch_keys(spark, f"{self.state_dir}/{name}", _header()["invoice_id"], batch_id)
                  for name in ("staged_invoices", "staged_items")]
        touched = materialize(staged[0].union(staged[1]).distinct())
        buckets = touched_buckets(touched, "invoice_id", self.buckets)
        fresh = self.fact_rows(spark, touched, buckets, batch_id)
        if not self.with_daily:
            self._replace_invoices(spark, fresh, touched, buckets, batch_id)
            return
        with computed_once(fresh) as fresh:
            self._replace_invoices(spark, fresh, touched, buckets, batch_id)
            before = self.fact_rows(spark, touched, buckets, batch_id - 1)
            self._apply_daily(spark, daily_delta(before, fresh), batch_id)

    def _part(self, day: str) -> Column:
        """The part of the fact that holds an invoice: its billing month and, within it, a bucket."""
        within = max(1, self.buckets // MONTHS)
        return F.concat_ws("-", F.date_format(day, "yyyy-MM"), bucket_of(F.col("invoice_id"), within))

    def _replace_invoices(self, spark: SparkSession, fresh: DataFrame, touched: DataFrame, buckets: list[int],
                          batch_id: int) -> None:
        """Put ``fresh`` in place of the ``touched`` invoices' rows.

        An invoice's rows stand in the month of one of its headers, so those
        name the parts to rewrite; only those of earlier batches have to be
        looked up.  Each part also gets a placeholder row without an invoice, so
        that a part whose every row went away is overwritten too.
        """
        heads = (read_staged(spark, f"{self.state_dir}/staged_invoices", _header(), buckets, batch_id)
                 .filter("invoice_id is not null and billed_at is not null"))
        earlier = heads.filter(F.col("batch_id") < batch_id).join(touched, "invoice_id", "left_semi")
        parts = (heads.filter(F.col("batch_id") == batch_id).unionByName(earlier)
                 .select(self._part("billed_at").alias("part")).distinct())
        parts = [r.part for r in parts.collect()]  # at most months x buckets names
        kept = (read_or_empty(spark, self.fact_path, fact_schema())
                .filter(F.col("part").isin(parts) & F.col("invoice_id").isNotNull())
                .join(touched, "invoice_id", "left_anti"))
        new = fresh.withColumn("part", self._part("day"))
        placeholders = spark.createDataFrame([(part,) for part in parts], "part string")
        rows = kept.unionByName(new.select(*kept.columns)).unionByName(placeholders, allowMissingColumns=True)
        replace_partitions(rows, self.fact_path, "part")

    def _apply_daily(self, spark: SparkSession, delta: DataFrame, batch_id: int) -> None:
        delta = materialize(delta.withColumn("month_key", F.date_format("day", "yyyy-MM")))
        # Calendar months the batch touched: a handful of strings, used as a partition filter.
        months = [r[0] for r in delta.select("month_key").distinct().collect()]
        stored = read_or_empty(spark, self.daily_path, daily_schema()).filter(F.col("month_key").isin(months))
        both = stored.join(delta, ["day", "company_id", "month_key"], "full_outer")
        apply = F.col("d_lines").isNotNull() & (F.coalesce(F.col("applied_batch"), F.lit(-1)) < F.lit(batch_id))

        def moved(value: str, change: str) -> Column:
            return F.when(apply, F.coalesce(F.col(value), F.lit(0)) + F.col(change)).otherwise(F.col(value))

        rows = both.select(
            "day", "company_id",
            moved("net", "d_net").cast("decimal(38,6)").alias("net"),
            moved("valued", "d_valued").cast("bigint").alias("valued"),
            moved("lines", "d_lines").cast("bigint").alias("lines"),
            F.when(apply, F.lit(batch_id)).otherwise(F.col("applied_batch")).cast("bigint").alias("applied_batch"),
            "month_key")
        replace_partitions(rows, self.daily_path, "month_key")


def daily_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per (day, company): what ``after`` adds to the daily totals and ``before`` takes away.

    ``d_net`` sums the non-NULL nets (0 when none), ``d_valued`` counts them and
    ``d_lines`` counts lines, each as after minus before, so the totals stay exact.
    """
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select("day", "company_id", (F.col("net") * F.lit(sign)).alias("net"),
                         F.lit(sign).alias("n"),
                         F.when(F.col("net").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).alias("v"))

    both = signed(before, -1).unionByName(signed(after, 1))
    return (both.groupBy("day", "company_id")
            .agg(F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,6)").alias("d_net"),
                 F.sum("v").cast("bigint").alias("d_valued"), F.sum("n").cast("bigint").alias("d_lines")))


def fact_schema() -> StructType:
    return StructType.fromDDL(
        "invoice_id bigint, line_seq bigint, company_id bigint, seller_id bigint, partner_id bigint, "
        "product_id bigint, leaf_id bigint, day date, net decimal(20,6), part string")


def daily_schema() -> StructType:
    return StructType.fromDDL("day date, company_id bigint, net decimal(38,6), valued bigint, lines bigint, "
                              "applied_batch bigint, month_key string")


def start_sales_fact_stream(spark: SparkSession, invoices_path: str, items_path: str, op_types: DataFrame,
                            products: DataFrame, state_dir: str, rules: SiteRules = SiteRules(),
                            with_daily: bool = False, max_files_per_trigger: int | None = None,
                            available_now: bool = True, buckets: int = BUCKETS) -> tuple[StreamingQuery, SalesFactUpdater]:
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    updater = SalesFactUpdater(op_types, products, state_dir, rules, with_daily, buckets)
    for path in (updater.fact_path, updater.daily_path):
        finish_replacement(spark, path)
    writer = (tagged_stream(spark, invoices_path, items_path, max_files_per_trigger).writeStream
              .foreachBatch(updater).option("checkpointLocation", f"{updater.state_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), updater
