"""Report jobs over a folder of table snapshots.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns the result DataFrame, lazily where the operator allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilldesk.operators import reports
from tilldesk.plans.params import WINDOW_END, WINDOW_START, default_expense_report, default_sales_report
from tilldesk.session import prepare
from tilldesk.sources.tables import load_table


def sales_report_page(spark: SparkSession, base: str) -> DataFrame:
    """First page (200 rows) of the busiest shop's owner's sales report over the data window."""
    prepare(spark)
    tx = load_table(spark, base, "transactions")
    r = default_sales_report(tx, load_table(spark, base, "users"))
    return reports.sales_report_page(tx, r)


def sales_report_count(spark: SparkSession, base: str) -> DataFrame:
    """Sales the busiest shop's owner report covers before paging."""
    prepare(spark)
    tx = load_table(spark, base, "transactions")
    r = default_sales_report(tx, load_table(spark, base, "users"))
    return reports.sales_report_count(tx, r)


def sales_report_all_pages(spark: SparkSession, base: str) -> DataFrame:
    """Page number and cursor of every sale in the busiest shop's owner report."""
    prepare(spark)
    tx = load_table(spark, base, "transactions")
    r = default_sales_report(tx, load_table(spark, base, "users"))
    return reports.sales_report_all_pages(tx, r)


def expense_report_page(spark: SparkSession, base: str) -> DataFrame:
    """First page of the busiest expense tenant's report over the data window."""
    prepare(spark)
    ex = load_table(spark, base, "expenses")
    return reports.expense_report_page(ex, default_expense_report(ex))


def expense_report_all_pages(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    ex = load_table(spark, base, "expenses")
    return reports.expense_report_all_pages(ex, default_expense_report(ex))


def report_counts_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Every user's sales-report count over the data window, filter all."""
    prepare(spark)
    return reports.report_counts_by_user(
        load_table(spark, base, "users"), load_table(spark, base, "transactions"), WINDOW_START, WINDOW_END
    )


def visible_sales_by_user(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return reports.visible_sales_by_user(load_table(spark, base, "users"), load_table(spark, base, "transactions"))


def shop_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily closing of every shop."""
    prepare(spark)
    return reports.shop_daily_totals(load_table(spark, base, "transactions"), load_table(spark, base, "expenses"))
