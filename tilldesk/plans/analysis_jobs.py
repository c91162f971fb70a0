"""Analysis jobs over a folder of table snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tilldesk.operators import analysis, staff
from tilldesk.plans.inventory_jobs import void_run
from tilldesk.session import prepare
from tilldesk.sources.tables import load_table

#: Four weeks before the tables end, so that the forecast can be compared with what was sold.
FORECAST_START = dt.datetime(2026, 6, 3, tzinfo=dt.timezone.utc)


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that sales hold together, for bundles, shelf layout and suggestions at the till."""
    prepare(spark)
    return analysis.bought_together(load_table(spark, base, "products"), load_table(spark, base, "transactions"))


def forecast_stockouts(spark: SparkSession, base: str, as_of: dt.datetime = FORECAST_START) -> DataFrame:
    """Expected sales of every product in the next four weeks and how long its stock lasts, for reordering in time."""
    prepare(spark)
    return analysis.forecast_stockouts(load_table(spark, base, "products"), load_table(spark, base, "transactions"), as_of)


def shop_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many shops keep selling in the months after their first sale."""
    prepare(spark)
    return analysis.shop_retention(load_table(spark, base, "tenants"), load_table(spark, base, "transactions"))


def unusual_cashiers(spark: SparkSession, base: str) -> DataFrame:
    """Staff whose voids, discounts, edits or backdated sales stand out from their colleagues', after all logged voids."""
    _, sales, _ = void_run(spark, base)
    return staff.unusual_sellers(load_table(spark, base, "users"), sales)
