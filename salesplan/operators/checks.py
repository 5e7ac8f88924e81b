"""Table checks: repeated keys, dangling references, byte limits and schema conformance.

Each check returns offending rows (never a boolean), so results can be
stored, counted or joined back.  Reference checks count the referencing rows
per value before joining (a partially aggregated count, so a hot value costs
one row per task), and only distinct values meet the referenced table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def repeated_keys(df: DataFrame, key: list[str], table_name: str, item_col: str) -> DataFrame:
    """Keys that occur in more than one row, with the row count."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), "plan_id", F.col(item_col).alias("item_id"), "rows"))


@dataclass(frozen=True)
class Reference:
    """``child.columns`` must exist in ``parent.parent_columns`` unless NULL."""

    name: str
    child: DataFrame
    columns: tuple[str, ...]
    parent: DataFrame
    parent_columns: tuple[str, ...]
    label: Column | None = None  # how the missing value is written as text


def dangling(ref: Reference) -> DataFrame:
    """Missing referenced values of one reference, with the number of referencing rows."""
    present = F.lit(True)
    for c in ref.columns:
        present = present & F.col(c).isNotNull()
    keys = ref.parent.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_columns, ref.columns)]).distinct()
    label = ref.label if ref.label is not None else F.col(ref.columns[0]).cast("string")
    # Count referencing rows per value first (partially aggregated, so a hot value is one row per
    # task), then anti-join the distinct values: the join shuffles values, not rows.
    counted = ref.child.filter(present).groupBy(*ref.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return (counted.join(keys, list(ref.columns), "left_anti")
            .groupBy(label.alias("value")).agg(F.sum("_rows").cast("bigint").alias("rows"))
            .select(F.lit(ref.name).alias("reference"), "value", "rows"))


def check_foreign_keys(references: list[Reference]) -> DataFrame:
    out = None
    for ref in references:
        part = dangling(ref)
        out = part if out is None else out.unionByName(part)
    return out


def over_byte_limit(df: DataFrame, key: str, column: str, limit: int) -> DataFrame:
    """Rows whose text is longer than ``limit`` bytes in UTF-8; NULL passes."""
    size = F.octet_length(F.col(column))
    return df.filter(size > limit).select(key, size.cast("int").alias("bytes"))


def conform_schema(df: DataFrame, schema: StructType, byte_limits: dict[str, int] | None = None) -> DataFrame:
    """Cast to a declared schema, add missing columns as NULL, and flag every value that doesn't fit.

    A value that does not cast, or has more digits than its column holds,
    becomes NULL (``try_cast``); ``_violations`` lists the columns where that
    happened, and those whose text exceeds its declared byte limit.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    known = [f for f in schema.fields if f.name in df.columns]
    flags = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name)) for f in known]
    flags += [F.when(F.octet_length(F.col(f.name).cast("string")) > byte_limits[f.name], F.lit(f.name))
              for f in known if f.name in (byte_limits or {})]
    violations = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    return df.select(*cols, violations.alias("_violations"))
