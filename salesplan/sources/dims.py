"""Size-checked broadcast of dimension tables.

A broadcast hint overrides Spark's own size estimate, so it is only given
after counting the rows (with a ``limit`` the count stops early on a big
table).  Above the bound the join is left to the planner: a shuffle join,
which adaptive execution may still turn into a broadcast from real sizes.

The verdict is remembered per session for the same plan over the same input
files (``semanticHash`` plus ``inputFiles``), so a dimension used by many
jobs is counted once; new or rewritten files change the key and are counted
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000

_VERDICTS: dict[tuple, bool] = {}


def _key(df: DataFrame, max_rows: int) -> tuple:
    return (df.sparkSession.sparkContext.applicationId, df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counted once per plan and input files)."""
    key = _key(df, max_rows)
    if key not in _VERDICTS:
        _VERDICTS[key] = df.limit(max_rows + 1).count() <= max_rows
    return _VERDICTS[key]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df
