"""Table registry and typed scans.

Each point-of-sale table has one declared schema (column order and Spark
types), the defaults a new row or an older snapshot's missing column takes,
and its never-null columns. ``load_table`` reads a Parquet snapshot and
projects it onto the declared schema: present columns are cast, missing ones
get their default and unknown ones are dropped, so every operator sees the
same typed layout whatever schema version wrote the file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

AUDIT = (
    "created_at timestamp, updated_at timestamp, created_by string, updated_by string, "
    "deleted_at timestamp, updated_seq bigint"
)

SCHEMAS: dict[str, str] = {
    "tenants": "id string, name string, plan string, status string, created_at timestamp, updated_at timestamp",
    "users": (
        "id string, tenant_id string, email string, name string, phone string, role string, status string, "
        "password_hash string, pin_hash string, permissions map<string,boolean>, last_login_at timestamp, "
        "created_at timestamp, updated_at timestamp"
    ),
    "device_sessions": (
        "id string, tenant_id string, user_id string, device_id string, refresh_token_hash string, "
        "created_at timestamp, last_seen_at timestamp, revoked_at timestamp"
    ),
    "password_reset_tokens": (
        "id string, tenant_id string, user_id string, token_hash string, expires_at timestamp, "
        "used_at timestamp, created_at timestamp"
    ),
    "categories": f"id string, tenant_id string, name string, is_visible boolean, icon string, priority int, {AUDIT}",
    "products": (
        "id string, tenant_id string, name string, price bigint, wholesale_price bigint, category_id string, "
        "stock int, min_stock int, unit string, unit_type string, base_unit string, unit_multiplier int, "
        "image string, barcode string, description string, variants string, track_cost boolean, cost bigint, "
        f"priority int, is_deleted boolean, {AUDIT}"
    ),
    "customers": (
        "id string, tenant_id string, name string, email string, phone string, address string, city string, "
        "date_of_birth date, gender string, is_active boolean, total_purchases int, total_spent bigint, "
        "last_purchase_date timestamp, loyalty_points int, customer_type string, notes string, "
        f"{AUDIT}"
    ),
    "discounts": f"id string, tenant_id string, name string, type string, value bigint, is_active boolean, {AUDIT}",
    "business_settings": (
        "id string, tenant_id string, business_name string, business_address string, business_phone string, "
        "business_email string, business_city string, operational_open_time string, "
        "operational_close_time string, tax_rate int, currency string, logo string, "
        "loyalty_per_amount bigint, loyalty_base_amount bigint, loyalty_points_per_base int, "
        "loyalty_rounding_mode string, loyalty_point_value bigint, vip_loyalty_base_amount bigint, "
        "vip_loyalty_points_per_base int, wholesale_loyalty_base_amount bigint, "
        f"wholesale_loyalty_points_per_base int, {AUDIT}"
    ),
    "expenses": (
        "id string, tenant_id string, amount bigint, category string, description string, date timestamp, "
        f"sync_recent_mobile boolean, {AUDIT}"
    ),
    "transactions": (
        "id string, tenant_id string, items string, total bigint, tax bigint, discount bigint, "
        "payment_method string, customer_name string, customer_phone string, cash_received bigint, "
        "change bigint, cashier string, timestamp timestamp, is_edited boolean, is_backdated boolean, "
        "notes string, sequence_number string, table_number string, sync_recent_mobile boolean, "
        f"{AUDIT}"
    ),
    "api_requests": (
        "request_seq bigint, received_at timestamp, method string, path string, tenant_id string, "
        "user_id string, session_id string, role string, claims map<string,boolean>, body string"
    ),
    "issued_credentials": (
        "request_seq bigint, secret_ok boolean, new_tenant_id string, new_user_id string, new_session_id string, "
        "new_token_hash string, new_password_hash string"
    ),
}

# Literal defaults of the data model, per table and column. "now" columns are
# filled from an explicit instant by ``defaults_for``.
NOW = object()
_AUDIT_DEFAULTS = {"created_at": NOW, "updated_at": NOW, "updated_seq": 0}
DEFAULTS: dict[str, dict[str, object]] = {
    "tenants": {"plan": "free", "status": "active", "created_at": NOW, "updated_at": NOW},
    "users": {"status": "active", "created_at": NOW, "updated_at": NOW},
    "device_sessions": {"created_at": NOW, "last_seen_at": NOW},
    "password_reset_tokens": {"created_at": NOW},
    "categories": {"is_visible": True, "priority": 0, **_AUDIT_DEFAULTS},
    "products": {
        "price": 0, "stock": 0, "unit_type": "piece", "base_unit": "pcs", "unit_multiplier": 1,
        "track_cost": False, "priority": 0, "is_deleted": False, **_AUDIT_DEFAULTS,
    },
    "transactions": {
        "items": "[]", "total": 0, "tax": 0, "discount": 0, "timestamp": NOW, "is_edited": False,
        "is_backdated": False, "sync_recent_mobile": False, **_AUDIT_DEFAULTS,
    },
    "expenses": {"amount": 0, "date": NOW, "sync_recent_mobile": False, **_AUDIT_DEFAULTS},
    "customers": {
        "is_active": True, "total_purchases": 0, "total_spent": 0, "loyalty_points": 0,
        "customer_type": "regular", **_AUDIT_DEFAULTS,
    },
    "discounts": {"is_active": True, **_AUDIT_DEFAULTS},
    "business_settings": {
        "business_name": "", "business_address": "", "business_phone": "", "business_email": "",
        "business_city": "", "operational_open_time": "00:00", "operational_close_time": "23:59",
        "tax_rate": 0, "currency": "IDR", **_AUDIT_DEFAULTS,
    },
    "api_requests": {},
    "issued_credentials": {},
}

# Columns that may never be null in a stored row.
REQUIRED: dict[str, tuple[str, ...]] = {
    "tenants": ("id", "name", "plan", "status", "created_at", "updated_at"),
    "users": ("id", "tenant_id", "email", "name", "role", "status", "created_at", "updated_at"),
    "device_sessions": ("id", "tenant_id", "user_id", "refresh_token_hash", "created_at", "last_seen_at"),
    "password_reset_tokens": ("id", "tenant_id", "user_id", "token_hash", "expires_at", "created_at"),
    "categories": ("id", "tenant_id", "name", "is_visible", "priority", "created_at", "updated_at", "updated_seq"),
    "products": (
        "id", "tenant_id", "name", "price", "stock", "unit_type", "base_unit", "unit_multiplier", "track_cost",
        "priority", "is_deleted", "created_at", "updated_at", "updated_seq",
    ),
    "customers": (
        "id", "tenant_id", "name", "phone", "is_active", "total_purchases", "total_spent", "loyalty_points",
        "customer_type", "created_at", "updated_at", "updated_seq",
    ),
    "discounts": ("id", "tenant_id", "name", "type", "value", "is_active", "created_at", "updated_at", "updated_seq"),
    "business_settings": (
        "id", "tenant_id", "business_name", "business_address", "business_phone", "business_email",
        "business_city", "operational_open_time", "operational_close_time", "tax_rate", "currency",
        "created_at", "updated_at", "updated_seq",
    ),
    "expenses": ("id", "tenant_id", "amount", "category", "date", "sync_recent_mobile", "created_at", "updated_at",
                 "updated_seq"),
    "transactions": (
        "id", "tenant_id", "items", "total", "tax", "discount", "payment_method", "is_edited", "is_backdated",
        "timestamp", "sync_recent_mobile", "created_at", "updated_at", "updated_seq",
    ),
    "api_requests": ("request_seq", "received_at", "method", "path"),
    "issued_credentials": (
        "request_seq", "new_tenant_id", "new_user_id", "new_session_id", "new_token_hash", "new_password_hash",
    ),
}

# The six tables devices change through uploads.
SYNCED_TABLES = ("categories", "products", "transactions", "expenses", "customers", "discounts")


def schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def columns(table: str) -> list[str]:
    return schema(table).fieldNames()


def default_column(table: str, column: str, now: Column | None = None) -> Column:
    """The declared default of ``table.column`` as a typed Column (null when none)."""
    dtype = schema(table)[column].dataType
    value = DEFAULTS[table].get(column)
    if value is NOW:
        expr = now if now is not None else F.current_timestamp()
    elif value is None:
        expr = F.lit(None)
    else:
        expr = F.lit(value)
    return expr.cast(dtype)


def conform(df: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Project ``df`` onto the declared schema: cast present columns, default missing ones, drop extras."""
    present = set(df.columns)
    cols = []
    for field in schema(table).fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(default_column(table, field.name, now).alias(field.name))
    return df.select(*cols)


def table_path(base: str, table: str) -> str:
    return os.path.join(base, f"{table}.parquet")


def load_table(spark: SparkSession, base: str, table: str, now: Column | None = None) -> DataFrame:
    """Typed scan of one table snapshot under folder ``base``."""
    return conform(spark.read.parquet(table_path(base, table)), table, now)


def load_snapshot(spark: SparkSession, path: str, table: str, now: Column | None = None) -> DataFrame:
    """Typed scan of a snapshot at an explicit path, e.g. one written before a schema change."""
    return conform(spark.read.parquet(path), table, now)
