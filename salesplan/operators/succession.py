"""The next row of the same key, without gathering a whole key in one task.

``lead`` over ``Window.partitionBy(key)`` sorts every row of a key in one
task, so a key holding a third of the rows (a partner edited by a bulk job,
say) becomes one huge task.  Here rows are first cut into slices of the order
column (``order // slice_width``): ``lead`` runs within each ``(key, slice)``,
which holds at most ``slice_width`` rows when the order column is unique.
The last row of a slice then takes the first row of the key's next non-empty
slice, found through one small row per ``(key, slice)``; only those slice
heads of a key meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Order values per slice: bounds the rows of one key that one window task sorts.
DEFAULT_SLICE_WIDTH = 1 << 20


def with_next(df: DataFrame, key: str, order: str, carry: list[str], prefix: str = "next_",
              slice_width: int = DEFAULT_SLICE_WIDTH) -> DataFrame:
    """``df`` plus ``{prefix}{order}`` and ``{prefix}{c}`` for each ``c`` in ``carry``: the values of
    the next row of the same ``key`` by ``order`` (NULL for a key's last row).

    ``order`` must be an integral column, unique within a key, with no NULLs.
    """
    nxt = [order] + list(carry)
    sliced = df.withColumn("_slice", F.floor(F.col(order) / F.lit(slice_width)))
    w = Window.partitionBy(key, "_slice").orderBy(order)
    local = sliced.select("*", *[F.lead(c).over(w).alias(f"_local_{c}") for c in nxt])

    # One row per (key, slice): its first row, and the first row of the key's next slice.
    heads = (sliced.groupBy(key, "_slice")
             .agg(F.min(F.struct(*[F.col(c) for c in nxt])).alias("_head")))
    w_slices = Window.partitionBy(key).orderBy("_slice")
    following = heads.select(key, "_slice", F.lead("_head").over(w_slices).alias("_following"))

    joined = local.join(following, [key, "_slice"], "left")
    in_slice = F.col(f"_local_{order}").isNotNull()
    out = [F.when(in_slice, F.col(f"_local_{c}")).otherwise(F.col("_following")[c]).alias(f"{prefix}{c}")
           for c in nxt]
    return joined.select(*df.columns, *out)
