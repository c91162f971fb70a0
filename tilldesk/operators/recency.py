"""The seven-day "recent" flag devices use to pick rows they keep locally.

The stored ``sync_recent_mobile`` is set when a row arrives and goes stale;
these jobs recompute it for a given instant and report which rows flipped.
Sales stay recent when deleted; expenses must be live.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = 7


def window_start(as_of: dt.datetime, days: int = RECENT_DAYS) -> Column:
    return F.lit(as_of - dt.timedelta(days=days))


def sale_is_recent(as_of: dt.datetime, days: int = RECENT_DAYS) -> Column:
    return F.coalesce(F.col("timestamp") >= window_start(as_of, days), F.lit(False))


def expense_is_recent(as_of: dt.datetime, days: int = RECENT_DAYS) -> Column:
    return F.coalesce(F.col("deleted_at").isNull() & (F.col("date") >= window_start(as_of, days)), F.lit(False))


def refresh_flags(df: DataFrame, recent: Column) -> DataFrame:
    """The table with ``sync_recent_mobile`` recomputed and a ``flipped`` column; nothing else changes."""
    flipped = ~F.col("sync_recent_mobile").eqNullSafe(recent)
    return df.select(
        *[recent.alias(c) if c == "sync_recent_mobile" else F.col(c) for c in df.columns], flipped.alias("flipped")
    )


def recent_sync_set(tx: DataFrame, ex: DataFrame, as_of: dt.datetime, days: int = RECENT_DAYS) -> DataFrame:
    """Per tenant, the sales and expenses inside the recent window (what the flag would select)."""
    sales = tx.filter(sale_is_recent(as_of, days)).select(
        F.lit("sale").alias("kind"), "id", "tenant_id", F.col("timestamp").alias("event_time"), "deleted_at"
    )
    expenses = ex.filter(expense_is_recent(as_of, days)).select(
        F.lit("expense").alias("kind"), "id", "tenant_id", F.col("date").alias("event_time"), "deleted_at"
    )
    return sales.unionByName(expenses)
