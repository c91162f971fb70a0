"""Small hand-built tables for edge-case tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tilldesk.sources.tables import conform, schema

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 1, 12, 0, 0, tzinfo=UTC)

OWNER_CLAIMS = {k: True for k in (
    "canManageCashiers", "canManageProducts", "canManageCategories", "canManageDiscounts", "canManageCustomers",
    "canEditTransactions", "canDeleteTransactions", "canAddExpenses", "canViewReports")}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A typed table from partial rows; absent columns are null."""
    sch = schema(name)
    full = [tuple(r.get(f.name) for f in sch.fields) for r in rows]
    return conform(spark.createDataFrame(full, sch), name)


def request(seq: int, method: str, path: str, body=None, tenant="T1", user="U1", session="S1", role="owner",
            claims=None, at: dt.datetime | None = None) -> dict:
    return {
        "request_seq": seq, "received_at": at or T0 + dt.timedelta(minutes=seq), "method": method, "path": path,
        "tenant_id": tenant, "user_id": user, "session_id": session, "role": role,
        "claims": OWNER_CLAIMS if claims is None else claims,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def session_row(sid="S1", tenant="T1", user="U1") -> dict:
    return {"id": sid, "tenant_id": tenant, "user_id": user, "refresh_token_hash": "h-" + sid,
            "created_at": T0 - dt.timedelta(days=1), "last_seen_at": T0 - dt.timedelta(days=1)}
