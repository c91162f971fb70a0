from tests.oracle import assert_same
from tilldesk.plans import catalog_jobs, settings_sql


def test_business_settings_upsert_matches_sql(spark, sf_small):
    assert_same(catalog_jobs.upsert_business_settings(spark, sf_small), sf_small,
                settings_sql.UPSERTED_BUSINESS_SETTINGS)


def test_printer_settings_match_sql(spark, sf_small):
    assert_same(catalog_jobs.printer_settings_from_requests(spark, sf_small), sf_small,
                settings_sql.PRINTER_SETTINGS_AFTER_EDITS)
