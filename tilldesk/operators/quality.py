"""Data quality: unique keys, references and row rules.

Violations are found with partial aggregates (key counts) and anti-joins;
offending keys are few, so joining them back is cheap, and AQE splits a hot
key's partition if one key holds many rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldesk.functions.permissions import PERMISSION_KEYS
from tilldesk.functions.text import is_email, is_hhmm, js_trim


@dataclass(frozen=True)
class UniqueKey:
    """A unique key: its table, key parts (lower-cased where the key lowers) and the rows it covers."""

    name: str
    table: str
    parts: tuple[tuple[str, bool], ...]
    live_only: bool = False
    not_null: tuple[str, ...] = ()


# The data model's unique keys.
UNIQUE_KEYS = (
    UniqueKey("users_tenant_email", "users", (("tenant_id", False), ("email", False))),
    UniqueKey("users_email_global", "users", (("email", True),)),
    UniqueKey("sessions_token", "device_sessions", (("refresh_token_hash", False),)),
    UniqueKey("reset_token", "password_reset_tokens", (("token_hash", False),)),
    UniqueKey("categories_name", "categories", (("tenant_id", False), ("name", False)), live_only=True),
    UniqueKey("products_barcode", "products", (("tenant_id", False), ("barcode", False)), live_only=True,
              not_null=("barcode",)),
    UniqueKey("customers_phone", "customers", (("tenant_id", False), ("phone", False))),
    UniqueKey("discounts_name", "discounts", (("tenant_id", False), ("name", True)), live_only=True),
    UniqueKey("business_settings_tenant", "business_settings", (("tenant_id", False),), live_only=True),
)


def key_value(key: UniqueKey) -> Column:
    parts = [F.lower(F.col(c)) if lowered else F.col(c) for c, lowered in key.parts]
    return F.concat_ws("|", *parts)


def unique_key_violations(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """Rows whose key value is shared with another row the key covers."""
    rows = None
    for key in keys:
        df = tables[key.table]
        if key.live_only:
            df = df.filter(F.col("deleted_at").isNull())
        for c in key.not_null:
            df = df.filter(F.col(c).isNotNull())
        for c, _ in key.parts:
            df = df.filter(F.col(c).isNotNull())
        part = df.select(F.lit(key.name).alias("key_name"), F.lit(key.table).alias("table_name"), F.col("id"),
                         key_value(key).alias("key_value"))
        rows = part if rows is None else rows.unionByName(part)
    # One partial aggregate over every key's values finds the shared ones; one semi-join returns their rows.
    dup = rows.groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return rows.join(dup.select("key_name", "key_value"), ["key_name", "key_value"], "left_semi").select(
        "key_name", "table_name", "id", "key_value")


# Foreign keys: (child table, column, parent table).
REFERENCES = tuple(
    (t, "tenant_id", "tenants")
    for t in ("users", "device_sessions", "password_reset_tokens", "categories", "products", "customers",
              "discounts", "business_settings", "expenses", "transactions")
) + (
    ("device_sessions", "user_id", "users"),
    ("password_reset_tokens", "user_id", "users"),
    ("products", "category_id", "categories"),
)


def broken_references(tables: dict[str, DataFrame], refs=REFERENCES) -> DataFrame:
    """One row per (row, column) whose non-null foreign key names no parent row."""
    rows = None
    for child, column, parent in refs:
        part = tables[child].filter(F.col(column).isNotNull()).select(
            F.lit(child).alias("table_name"), "id", F.lit(column).alias("column_name"),
            F.col(column).alias("value"), F.lit(parent).alias("parent"))
        rows = part if rows is None else rows.unionByName(part)
    parents = None
    for parent in sorted({p for _, _, p in refs}):
        part = tables[parent].select(F.lit(parent).alias("parent"), F.col("id").alias("value"))
        parents = part if parents is None else parents.unionByName(part)
    # Every reference meets its parents in one anti-join on (parent table, id).
    return rows.join(parents, ["parent", "value"], "left_anti").select("table_name", "id", "column_name", "value")


def _failed(rules: list[tuple[str, Column]]) -> Column:
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.filter(arr, lambda x: x.isNotNull())


def user_rule_failures(users: DataFrame) -> DataFrame:
    """Every users row with the names of the account rules it breaks (empty when valid)."""
    known = F.array(*[F.lit(k) for k in PERMISSION_KEYS])
    unknown_key = F.coalesce(F.size(F.array_except(F.map_keys(F.col("permissions")), known)) > 0, F.lit(False))
    rules = [
        ("email_invalid", ~is_email(F.col("email"))),
        ("name_empty", F.coalesce(js_trim(F.col("name")) == "", F.lit(True))),
        ("phone_empty", F.col("phone").isNotNull() & (js_trim(F.col("phone")) == "")),
        ("role_invalid", ~F.coalesce(F.col("role").isin("owner", "admin", "cashier"), F.lit(False))),
        ("status_invalid", ~F.coalesce(F.col("status").isin("active", "disabled"), F.lit(False))),
        ("permission_key_unknown", unknown_key),
        ("secret_missing",
         ((F.col("role") == "cashier") & F.col("pin_hash").isNull())
         | ((F.col("role") == "admin") & F.col("pin_hash").isNull() & F.col("password_hash").isNull())),
    ]
    return users.withColumn("failed", _failed(rules))


def settings_rule_failures(settings: DataFrame) -> DataFrame:
    """Every business_settings row with the names of the settings rules it breaks."""
    rules = [
        ("name_empty", F.col("business_name") == ""),
        ("address_empty", F.col("business_address") == ""),
        ("phone_empty", F.col("business_phone") == ""),
        ("email_invalid", (F.col("business_email") != "") & ~is_email(F.col("business_email"))),
        ("open_time_invalid", ~is_hhmm(F.col("operational_open_time"))),
        ("close_time_invalid", ~is_hhmm(F.col("operational_close_time"))),
    ]
    return settings.withColumn("failed", _failed(rules))


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("failed") > 0)


def accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("failed") == 0).drop("failed")
