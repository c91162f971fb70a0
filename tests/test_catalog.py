import pytest

from tests.oracle import assert_same
from tilldesk.plans import catalog_jobs, catalog_sql


def test_requested_units_match_sql(spark, sf_small):
    assert_same(catalog_jobs.normalize_requested_units(spark, sf_small), sf_small, catalog_sql.REQUESTED_UNITS)


def test_catalog_request_failures_match_sql(spark, sf_small):
    assert_same(catalog_jobs.validate_catalog_requests(spark, sf_small), sf_small,
                catalog_sql.CATALOG_REQUEST_FAILURES)
