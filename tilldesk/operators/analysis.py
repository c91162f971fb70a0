"""Analyses across shops: products that sell together, sales forecasts, and shops that stay.

All read live sales only, so voiding a sale takes it out of every figure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilldesk.operators.inventory import explode_sale_items
from tilldesk.session import checkpoint_dir

PERIOD_DAYS = 28
#: Periods in the long and in the recent average of a forecast.
LONG, RECENT = 13, 3
#: Sums of quantities stop here, so that their squares stay finite.
MAX_QUANTITY = 1e100


def bought_together(products: DataFrame, tx: DataFrame) -> DataFrame:
    """Every pair of live products that some sale of their shop holds, and how much likelier than by chance (lift).

    A sale's products are one sorted list, as short as the sale itself; pairs come from the list without a join and are
    counted per task before they move, so a shop with most of all sales is spread over many tasks. All joined tables grow
    with the catalog or the sales. Spark takes tables made from parsed JSON for much smaller than they are, so the joins
    ask to be merges: none of these tables is sent whole to the driver and every task.
    """
    live = products.where("deleted_at is null").select("tenant_id", F.col("id").alias("product_id")).distinct()
    lines = explode_sale_items(tx.where("deleted_at is null")).select("tenant_id", "transaction_id", "product_id")
    checkpoint_dir(tx.sparkSession)
    sales = (
        lines.join(live.hint("merge"), ["tenant_id", "product_id"], "left_semi")
        .groupBy("tenant_id", "transaction_id").agg(F.sort_array(F.collect_set("product_id")).alias("held"))
        .checkpoint()  # three counts read it; the lines are parsed once
    )
    shops = sales.groupBy("tenant_id").agg(F.count("*").alias("shop_sales"))
    single = sales.select("tenant_id", F.explode("held").alias("product")).groupBy("tenant_id", "product").agg(F.count("*").alias("sales"))
    firsts = sales.where(F.size("held") > 1).select("tenant_id", "held", F.posexplode("held").alias("at", "product_a"))
    later = F.slice("held", F.col("at") + 2, F.size("held"))
    pairs = (
        firsts.select("tenant_id", "product_a", F.explode(later).alias("product_b"))
        .groupBy("tenant_id", "product_a", "product_b").agg(F.count("*").alias("sales_together"))
    )
    count_of = lambda side: single.select("tenant_id", F.col("product").alias(f"product_{side}"), F.col("sales").alias(f"sales_{side}"))
    lift = F.col("sales_together").cast("double") * F.col("shop_sales") / (F.col("sales_a").cast("double") * F.col("sales_b"))
    first = count_of("a").join(shops.hint("merge"), "tenant_id")
    return (
        pairs.join(first.hint("merge"), ["tenant_id", "product_a"]).join(count_of("b").hint("merge"), ["tenant_id", "product_b"])
        .select("tenant_id", "product_a", "product_b", "sales_together", "sales_a", "sales_b", "shop_sales", lift.alias("lift"))
    )


def _average(periods: Column, first: int, count: int) -> Column:
    """Mean quantity of ``count`` periods that end ``first`` periods before the forecast starts."""
    return sum(F.coalesce(F.get(periods, F.lit(i)), F.lit(0.0)) for i in range(first, first + count)) / count


def forecast_stockouts(products: DataFrame, tx: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What every live product will sell in the four weeks from ``as_of`` on, and for how many days its stock lasts.

    The forecast lies between a product's average over the year before and that over the last twelve weeks. How much the
    recent weeks count is the least-squares weight for predicting the four weeks before ``as_of`` from those before them,
    so products follow trends only where the whole table shows that trends last. Later sales have no influence.
    """
    span = dt.timedelta(days=PERIOD_DAYS)
    known = tx.where(F.col("deleted_at").isNull() & (F.col("timestamp") < F.lit(as_of)) & (F.col("timestamp") >= F.lit(as_of - (LONG + 1) * span)))
    # Period 0 ends at as_of, period 1 where period 0 starts, and so on.
    before = F.unix_micros(F.lit(as_of)) - F.unix_micros("timestamp") - 1
    lines = explode_sale_items(known, "timestamp").withColumn("period", F.floor(before / int(span.total_seconds() * 1_000_000)))
    sums = [F.least(F.sum(F.when(F.col("period") == i, F.col("quantity")).otherwise(0.0)), F.lit(MAX_QUANTITY)) for i in range(LONG + 1)]
    sold = lines.groupBy("tenant_id", F.col("product_id").alias("id")).agg(F.array(*sums).alias("periods"))
    live = products.where("deleted_at is null").select("id", "tenant_id", "stock")
    checkpoint_dir(products.sparkSession)
    rows = live.join(sold, ["tenant_id", "id"], "left").checkpoint()

    periods = F.col("periods")
    usual, change = _average(periods, 1, LONG), _average(periods, 1, RECENT) - _average(periods, 1, LONG)
    fit = rows.agg(F.sum(change * (F.get(periods, F.lit(0)) - usual)).alias("with"), F.sum(change * change).alias("own")).first()
    weight = min(max(fit["with"] / fit["own"], 0.0), 1.0) if fit["own"] else 0.0
    expected = (1 - weight) * _average(periods, 0, LONG) + weight * _average(periods, 0, RECENT)
    return rows.select(F.col("id").alias("product_id"), "tenant_id", "stock", expected.alias("expected_quantity")).withColumn(
        "days_left", F.when(F.col("expected_quantity") > 0, F.greatest("stock", F.lit(0)) * float(PERIOD_DAYS) / F.col("expected_quantity")))


def shop_retention(tenants: DataFrame, tx: DataFrame) -> DataFrame:
    """Of the shops whose first sale fell in a month (UTC), how many sold again in each month after it."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    active = (
        tx.where("deleted_at is null and timestamp is not null").select("tenant_id", F.trunc(day, "month").alias("month")).distinct()
        .join(tenants.select(F.col("id").alias("tenant_id")).distinct(), "tenant_id", "left_semi")
    )
    first = active.groupBy("tenant_id").agg(F.min("month").alias("cohort"))
    number = lambda month: F.year(month) * 12 + F.month(month)
    counts = (
        active.join(first, "tenant_id").groupBy("cohort", (number("month") - number("cohort")).alias("month_no"))
        .agg(F.count("*").alias("active_shops"))
    )
    # Every shop of a cohort is active in its first month.
    size = F.max("active_shops").over(Window.partitionBy("cohort"))  # a row for each month
    return counts.withColumn("shops", size).select("cohort", "month_no", "shops", "active_shops", (F.col("active_shops") / F.col("shops")).alias("retention"))
