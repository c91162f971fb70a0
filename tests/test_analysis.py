"""Analyses against reference SQL and on hand-built rows (all made up for the tests)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import table
from tests.oracle import assert_same
from tilldesk.operators import analysis, inventory
from tilldesk.plans import analysis_jobs, analysis_sql
from tilldesk.sources.tables import load_table

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _sale(sid, held, days=1, tenant="T1", **extra):
    items = [{"product": {"id": p}, "quantity": q} for p, q in held]
    return {"id": sid, "tenant_id": tenant, "timestamp": AS_OF - dt.timedelta(days=days), "items": json.dumps(items), **extra}


def _products(spark, *ids, **extra):
    return table(spark, "products", [{"id": p, "tenant_id": "T1", "name": p, "stock": 14, **extra} for p in ids])


def test_analyses_match_sql(spark, sf_small):
    assert_same(analysis_jobs.bought_together(spark, sf_small), sf_small, analysis_sql.PRODUCT_PAIRS_IN_SALES)
    assert_same(analysis_jobs.shop_retention(spark, sf_small), sf_small, analysis_sql.SHOPS_ACTIVE_AFTER_FIRST_SALE)


def test_pairs_count_each_live_sale_once(spark):
    sales = [_sale("a", [("q", 1), ("p", 1), ("p", 2), ("gone", 1)]), _sale("b", [("p", 1)]), _sale("c", [("p", 1), ("q", 1)], deleted_at=AS_OF),
             _sale("d", [("p", 1), ("q", 1)], tenant="T2"), _sale("e", [("gone", 1)])]
    rows = analysis.bought_together(_products(spark, "p", "q", "r"), table(spark, "transactions", sales)).collect()
    assert [tuple(r) for r in rows] == [("T1", "p", "q", 1, 2, 1, 2, 1.0)]


def test_pairs_are_joined_without_broadcasts(spark, capsys):
    pairs = analysis.bought_together(_products(spark, "p", "q"), table(spark, "transactions", [_sale("a", [("q", 1), ("p", 1)])]))
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_retention_counts_shops_that_pause(spark):
    sales = [_sale("a", [], 200), _sale("b", [], 199), _sale("c", [], 20), _sale("d", [], 201, "T2"), _sale("e", [], 5, "unknown"), _sale("f", [], 9, "T2", deleted_at=AS_OF)]
    shops = table(spark, "tenants", [{"id": t, "name": t} for t in ("T1", "T2", "T3")])
    rows = analysis.shop_retention(shops, table(spark, "transactions", sales)).orderBy("month_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 2, 2, 1.0), (6, 2, 1, 0.5)]


def test_forecast_ignores_later_sales(spark):
    sales = [_sale(f"s{i}", [("p", 7)], 28 * i + 1) for i in range(14)] + [_sale("huge", [("r", 1e308), ("r", 1e308)])]
    later = [_sale("now", [("p", 500)], 0), _sale("next", [("q", 500)], -3)]
    products = _products(spark, "p", "q", "r")
    found, same = ({r.product_id: r for r in analysis.forecast_stockouts(products, table(spark, "transactions", s), AS_OF).collect()} for s in (sales, sales + later))
    assert found == same and found["p"].expected_quantity == pytest.approx(7) and found["p"].days_left == pytest.approx(56)
    assert found["q"].expected_quantity == 0 and found["q"].days_left is None and 0 < found["r"].expected_quantity < float("inf")


def test_forecast_is_as_good_as_last_years_average(spark, sf_small):
    base = os.path.join(os.path.dirname(sf_small), "sf0.1")
    start = analysis_jobs.FORECAST_START
    lines = inventory.explode_sale_items(load_table(spark, base, "transactions").where("deleted_at is null"), "timestamp")
    within = lambda a, b: F.sum(F.when((F.col("timestamp") >= start + dt.timedelta(days=a)) & (F.col("timestamp") < start + dt.timedelta(days=b)), F.col("quantity")).otherwise(0))
    truth = lines.groupBy("tenant_id", "product_id").agg(within(0, 28).alias("sold"), (within(-364, 0) / 13).alias("plain"))
    both = analysis_jobs.forecast_stockouts(spark, base).join(truth, ["tenant_id", "product_id"], "left").na.fill(0, ["sold", "plain"])
    ours, plain = both.agg(F.sum(F.pow(F.col("expected_quantity") - F.col("sold"), 2)), F.sum(F.pow(F.col("plain") - F.col("sold"), 2))).first()
    assert ours <= 1.02 * plain
