"""Catalog, data-quality, recency and settings jobs over a folder of table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldesk.operators import access, catalog, quality, recency, settings
from tilldesk.plans.params import AS_OF
from tilldesk.session import prepare
from tilldesk.sources.requests import load_requests, with_route
from tilldesk.sources.tables import load_table

CATALOG_TABLES = ("users", "device_sessions", "password_reset_tokens", "categories", "products", "customers",
                  "discounts", "business_settings", "expenses", "transactions", "tenants")


def list_catalog_products(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return catalog.list_catalog(load_table(spark, base, "products"))


def list_catalog_categories(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return catalog.list_catalog(load_table(spark, base, "categories"))


def export_products_json(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return catalog.export_products(load_table(spark, base, "products"))


def export_categories_json(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return catalog.export_categories(load_table(spark, base, "categories"))


def _product_unit_requests(spark: SparkSession, base: str) -> DataFrame:
    posts = load_requests(spark, base, "POST", routes=("/v1/products",))
    patches = with_route(load_requests(spark, base, "PATCH", prefixes=("/v1/products/",)))
    patches = patches.filter((F.col("route") == "/v1/products/:id") & catalog.has_unit_field(F.col("body")))
    return posts.unionByName(patches.select(*posts.columns))


def normalize_requested_units(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return catalog.normalize_request_units(_product_unit_requests(spark, base))


def backfill_product_units(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return catalog.backfill_units(load_table(spark, base, "products")).select(
        "id", "unit", "unit_type", "base_unit", "unit_multiplier", "changed"
    )


def validate_catalog_requests(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    reqs = with_route(load_requests(spark, base, prefixes=("/v1/products", "/v1/categories")))
    reqs = reqs.filter(
        F.col("method").isin("POST", "PATCH")
        & (((F.col("method") == "POST") & F.col("route").isin("/v1/products", "/v1/categories"))
           | ((F.col("method") == "PATCH") & F.col("route").isin("/v1/products/:id", "/v1/categories/:id")))
    )
    return quality.quarantined(catalog.catalog_request_failures(reqs)).select("request_seq", "failed")


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    tables = {t: load_table(spark, base, t) for t in CATALOG_TABLES}
    return quality.unique_key_violations(tables)


def check_references(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    tables = {t: load_table(spark, base, t) for t in CATALOG_TABLES}
    return quality.broken_references(tables)


def validate_user_rows(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return quality.quarantined(quality.user_rule_failures(load_table(spark, base, "users"))).select(
        "id", "tenant_id", "failed"
    )


def validate_business_settings(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    checked = quality.settings_rule_failures(load_table(spark, base, "business_settings"))
    return quality.quarantined(checked).select("id", "tenant_id", "failed")


def refresh_recent_flags_sales(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    tx = load_table(spark, base, "transactions")
    return recency.refresh_flags(tx, recency.sale_is_recent(AS_OF)).select("id", "sync_recent_mobile", "flipped")


def refresh_recent_flags_expenses(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    ex = load_table(spark, base, "expenses")
    return recency.refresh_flags(ex, recency.expense_is_recent(AS_OF)).select("id", "sync_recent_mobile", "flipped")


def recent_sync_set(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return recency.recent_sync_set(load_table(spark, base, "transactions"), load_table(spark, base, "expenses"), AS_OF)


def current_business_settings(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return settings.current_business_settings(load_table(spark, base, "tenants"),
                                              load_table(spark, base, "business_settings"))


def _business_edits(spark: SparkSession, base: str) -> DataFrame:
    reqs = load_requests(spark, base, "PATCH", routes=("/v1/business-settings",))
    labeled = access.label_requests(reqs, load_table(spark, base, "device_sessions"))
    return settings.business_edit_status(labeled, load_table(spark, base, "business_settings"))


def upsert_business_settings(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return settings.upsert_business_settings(load_table(spark, base, "business_settings"),
                                             _business_edits(spark, base))


def business_settings_edit_status(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return _business_edits(spark, base).select("request_seq", "tenant_id", "status")


def printer_settings_from_requests(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    reqs = load_requests(spark, base, "PATCH", routes=("/v1/printer-settings",))
    labeled = access.label_requests(reqs, load_table(spark, base, "device_sessions"))
    return settings.printer_settings(load_table(spark, base, "tenants"), settings.printer_edit_counts(labeled))


def labeled_catalog_requests(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """Logged create, edit and delete requests of products or categories with their access label."""
    root = f"/v1/{kind}"
    posts = load_requests(spark, base, "POST", routes=(root,))
    others = load_requests(spark, base, prefixes=(root + "/",)).filter(F.col("method").isin("PATCH", "DELETE"))
    reqs = with_route(posts.unionByName(others))
    reqs = reqs.filter((F.col("route") == root) | (F.col("route") == root + "/:id"))
    return access.label_requests(reqs, load_table(spark, base, "device_sessions"))


def _catalog_requests(spark: SparkSession, base: str, kind: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(labeled requests, stored table, decided statuses) of product or category requests."""
    from tilldesk.operators import catalog_requests

    labeled = labeled_catalog_requests(spark, base, kind)
    stored = load_table(spark, base, kind)
    categories = load_table(spark, base, "categories") if kind == "products" else None
    return labeled, stored, catalog_requests.decide(labeled, stored, kind, categories)


def product_request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    _, _, decided = _catalog_requests(spark, base, "products")
    return decided


def apply_product_requests(spark: SparkSession, base: str) -> DataFrame:
    from tilldesk.operators import catalog_requests

    prepare(spark)
    labeled, stored, decided = _catalog_requests(spark, base, "products")
    return catalog_requests.apply(labeled, stored, decided, "products")


def apply_category_requests(spark: SparkSession, base: str) -> DataFrame:
    from tilldesk.operators import catalog_requests

    prepare(spark)
    labeled, stored, decided = _catalog_requests(spark, base, "categories")
    return catalog_requests.apply(labeled, stored, decided, "categories")


def category_request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    _, _, decided = _catalog_requests(spark, base, "categories")
    return decided
