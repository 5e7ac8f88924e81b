"""Login sessions: closing duplicate logins, listing open ones, and monthly activity.

Users are heavily skewed (one user may hold a large part of all logins), so
nothing here windows over a user's whole history: the per-user earliest
recent login is a partially aggregated ``min`` over one day of logins, and
only those recent rows are joined back.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_COLUMNS = ["user_id", "session_seq", "login_at", "logout_at"]


def _recent(as_of: datetime):
    return F.col("login_at") > F.lit(as_of - timedelta(days=1)).cast("timestamp_ntz")


def open_sessions(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Sessions with no logout that logged in after ``as_of`` minus one day (no upper bound)."""
    return sessions.filter(F.col("logout_at").isNull() & _recent(as_of)).select(*SESSION_COLUMNS)


def close_duplicate_sessions(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Every session, with recent open ones later than the user's earliest recent login closed at ``as_of``.

    The earliest recent login is taken over open and closed sessions, so a
    user can end with none open; ties for earliest all stay open.  Running it
    twice gives the same table.
    """
    recent = sessions.filter(_recent(as_of))
    older = sessions.filter(~_recent(as_of))
    earliest = recent.groupBy("user_id").agg(F.min("login_at").alias("_earliest"))
    closed = F.col("logout_at").isNull() & (F.col("login_at") > F.col("_earliest"))
    updated = (recent.join(earliest, "user_id", "inner")
               .select("user_id", "session_seq", "login_at",
                       F.when(closed, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("logout_at"))
                       .alias("logout_at"),
                       closed.alias("_closed")))
    return older.select(*SESSION_COLUMNS, F.lit(False).alias("_closed")).unionByName(updated)


def closed_count(marked: DataFrame) -> DataFrame:
    """How many sessions :func:`close_duplicate_sessions` closed (one row)."""
    return marked.agg(F.sum(F.col("_closed").cast("int")).cast("bigint").alias("closed_sessions"))


def user_login_activity(sessions: DataFrame) -> DataFrame:
    """Per user and login month: logins, active days, open sessions, hours of closed sessions, bad sessions."""
    rows = sessions.dropDuplicates(["session_seq"])
    good = F.col("logout_at").isNotNull() & (F.col("logout_at") >= F.col("login_at"))
    bad = F.col("logout_at").isNotNull() & (F.col("logout_at") < F.col("login_at"))
    # As an interval, since a cast to timestamps would go through the session's time zone and its clock changes.
    seconds = (F.col("logout_at") - F.col("login_at")).cast("interval second").cast("decimal(20,6)").cast("double")
    return (rows.groupBy("user_id", F.trunc(F.col("login_at").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("logins"),
                 F.countDistinct(F.col("login_at").cast("date")).alias("active_days"),
                 F.sum(F.col("logout_at").isNull().cast("int")).cast("bigint").alias("open_sessions"),
                 F.coalesce(F.sum(F.when(good, seconds / 3600)), F.lit(0.0)).alias("closed_hours"),
                 F.sum(bad.cast("int")).cast("bigint").alias("bad_sessions")))
