import datetime as dt

import pytest

from tests.oracle import assert_same
from tilldesk.plans import report_jobs, report_sql

UTC = dt.timezone.utc


def test_first_page_matches_sql(spark, sf_small):
    n = assert_same(report_jobs.sales_report_page(spark, sf_small), sf_small, report_sql.BUSIEST_OWNER_SALES_FIRST_PAGE)
    assert n == 200


def test_count_matches_sql(spark, sf_small):
    assert_same(report_jobs.sales_report_count(spark, sf_small), sf_small, report_sql.BUSIEST_OWNER_SALES_COUNT)


def test_all_pages_matches_sql(spark, sf_small):
    assert_same(report_jobs.sales_report_all_pages(spark, sf_small), sf_small, report_sql.BUSIEST_OWNER_SALES_ALL_PAGES)


def test_expense_pages_match_sql(spark, sf_small):
    assert_same(report_jobs.expense_report_page(spark, sf_small), sf_small, report_sql.BUSIEST_TENANT_EXPENSES_FIRST_PAGE)
    assert_same(report_jobs.expense_report_all_pages(spark, sf_small), sf_small,
                report_sql.BUSIEST_TENANT_EXPENSES_ALL_PAGES)


def test_counts_by_user_and_visibility_match_sql(spark, sf_small):
    assert_same(report_jobs.report_counts_by_user(spark, sf_small), sf_small, report_sql.SALES_COUNT_PER_USER)
    assert_same(report_jobs.visible_sales_by_user(spark, sf_small), sf_small, report_sql.VISIBLE_SALE_PAIRS)


def _sales(spark, rows):
    schema = "id string, tenant_id string, created_by string, timestamp timestamp, is_edited boolean, " \
             "deleted_at timestamp, payment_method string"
    return spark.createDataFrame(rows, schema)
