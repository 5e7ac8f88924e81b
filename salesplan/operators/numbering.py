"""Numbering rows in a sort order without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesplan.streaming.store import materialize


def number_sorted(df: DataFrame, parent: list[str], order: list[Column], name: str) -> DataFrame:
    """``df`` plus ``name``: 1..n in ``order`` within each value of the ``parent`` columns.

    Rows are range-partitioned by parent and order, numbered within their
    partition, and moved up by the rows of the same parent in the partitions
    before it.  So a parent holding most rows is spread over many tasks.
    ``order`` must tell all rows of a parent apart; parents are never NULL.
    The partitions are checkpointed, so that both passes see the same ones.
    """
    placed = materialize(df.repartitionByRange(*[F.col(p) for p in parent], *order)
                         .withColumn("_part", F.spark_partition_id()))
    counts = placed.groupBy(*parent, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*parent).orderBy("_part")) - F.col("_n")
    starts = counts.select(*parent, "_part", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy(*parent, "_part").orderBy(*order))
    return (placed.withColumn("_within", within).join(starts, [*parent, "_part"])
            .withColumn(name, (F.col("_before") + F.col("_within")).cast("bigint"))
            .drop("_part", "_within", "_before"))
