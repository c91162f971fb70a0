"""Default parameters of the single-report jobs, derived from the tables.

A report needs a tenant and a caller. The default is the shop with the most
sales (ties: smallest id) and its owner with the smallest id, over the whole
data window. Finding them is one aggregate whose single-row result goes to
the driver; no table data does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilldesk.operators.reports import ExpenseReport, SalesReport

UTC = dt.timezone.utc
WINDOW_START = dt.datetime(2025, 1, 1, tzinfo=UTC)
WINDOW_END = dt.datetime(2026, 7, 1, tzinfo=UTC)
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)


def busiest_tenant(facts: DataFrame) -> str:
    row = (
        facts.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("tenant_id").asc())
        .select("tenant_id")
        .first()
    )
    return row["tenant_id"]


def tenant_owner(users: DataFrame, tenant_id: str) -> tuple[str, str]:
    """(user id, role) of the tenant's owner with the smallest id; any user if it has no owner."""
    row = (
        users.filter(F.col("tenant_id") == tenant_id)
        .orderBy((F.col("role") != "owner").asc(), F.col("id").asc())
        .select("id", "role")
        .first()
    )
    return row["id"], row["role"]


def default_sales_report(tx: DataFrame, users: DataFrame, **overrides) -> SalesReport:
    tenant = busiest_tenant(tx)
    caller, role = tenant_owner(users, tenant)
    params = dict(tenant_id=tenant, caller_id=caller, role=role, start=WINDOW_START, end=WINDOW_END)
    params.update(overrides)
    return SalesReport(**params)


def default_expense_report(ex: DataFrame, **overrides) -> ExpenseReport:
    params = dict(tenant_id=busiest_tenant(ex), start=WINDOW_START, end=WINDOW_END)
    params.update(overrides)
    return ExpenseReport(**params)
