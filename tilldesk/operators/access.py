"""Access data: permissions, request authorization, sessions and logins.

``label_requests`` is the shared authorization step: each logged request is
PUBLIC, UNAUTHORIZED (no live session matching its token's caller), FORBIDDEN
(its route needs a permission the token's role and claims deny) or ALLOWED.
Every request-driven job starts from it. Sessions are joined by their unique
id, so the join never multiplies request rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldesk.functions import jsonbody as J
from tilldesk.functions.permissions import PERMISSION_KEYS, role_default_key, shown, shown_map
from tilldesk.functions.text import is_email, normalized_email
from tilldesk.sources.requests import path_part



def session_ttl() -> Column:
    """How long a refresh token stays valid after the session was last seen."""
    return F.expr("INTERVAL 30 DAYS")


def reset_ttl() -> Column:
    """How long a password-reset token stays valid after it is issued."""
    return F.expr("INTERVAL 30 MINUTES")

CALLER_COLUMNS = ("tenant_id", "user_id", "session_id", "role")


def _under(p: Column, root: str) -> Column:
    return (p == root) | p.startswith(root + "/")


def route_permission(method: Column, path: Column) -> tuple[Column, Column]:
    """(is_public, needed permission or null) for a request."""
    p = path_part(path)
    image_get = (method == "GET") & p.startswith("/v1/products/image/")
    public = _under(p, "/v1/auth") | _under(p, "/v1/internal-admin") | (p == "/health") | image_get
    perm = (
        F.when(public, F.lit(None))
        .when(p.isin("/v1/reports/transactions", "/v1/reports/transactions/count"), F.lit("canViewReports"))
        .when(p == "/v1/reports/expenses", F.lit("canAddExpenses"))
        .when((method == "DELETE") & p.startswith("/v1/transactions/"), F.lit("canDeleteTransactions"))
        .when(_under(p, "/v1/products"), F.lit("canManageProducts"))
        .when(_under(p, "/v1/categories"), F.lit("canManageCategories"))
        .when(_under(p, "/v1/users"), F.lit("canManageCashiers"))
    )
    return public, perm.cast("string")


def claim_allows(role: Column, claims: Column, perm: Column) -> Column:
    """Token check of one permission: owners always; else the claim, or the role default when absent."""
    present = F.coalesce(F.map_contains_key(claims, perm), F.lit(False))
    value = F.when(present, F.coalesce(claims[perm], F.lit(False))).otherwise(role_default_key(role, perm))
    return (role == "owner") | value


def with_session_check(requests: DataFrame, sessions: DataFrame, require_created: bool = True) -> DataFrame:
    """Add ``session_ok``: a session with the request's id, user and tenant that is live at received_at."""
    s = sessions.select(
        F.col("id").alias("_sid"), F.col("user_id").alias("_suser"), F.col("tenant_id").alias("_stenant"),
        F.col("created_at").alias("_screated"), F.col("revoked_at").alias("_srevoked"),
    )
    cond = (
        (F.col("session_id") == F.col("_sid"))
        & (F.col("user_id") == F.col("_suser"))
        & (F.col("tenant_id") == F.col("_stenant"))
        & (F.col("_srevoked").isNull() | (F.col("_srevoked") > F.col("received_at")))
    )
    if require_created:
        cond = cond & (F.col("_screated") <= F.col("received_at"))
    joined = requests.join(s, cond, "left")
    return joined.withColumn("session_ok", F.col("_sid").isNotNull()).drop(
        "_sid", "_suser", "_stenant", "_screated", "_srevoked"
    )


def caller_missing() -> Column:
    out = F.lit(False)
    for c in CALLER_COLUMNS:
        out = out | F.col(c).isNull()
    return out


def label_requests(requests: DataFrame, sessions: DataFrame, permission: Column | None = None,
                   require_created: bool = True) -> DataFrame:
    """Add ``permission`` and ``label`` (PUBLIC, UNAUTHORIZED, FORBIDDEN, ALLOWED) to request rows.

    ``permission`` overrides the route's own permission (a job that serves one
    route knows what it needs).
    """
    public, perm = route_permission(F.col("method"), F.col("path"))
    if permission is not None:
        perm = permission
        public = F.lit(False)
    checked = with_session_check(requests.withColumn("permission", perm).withColumn("_public", public),
                                 sessions, require_created)
    label = (
        F.when(F.col("_public"), F.lit("PUBLIC"))
        .when(caller_missing() | ~F.col("session_ok"), F.lit("UNAUTHORIZED"))
        .when(F.col("permission").isNotNull()
              & ~claim_allows(F.col("role"), F.col("claims"), F.col("permission")), F.lit("FORBIDDEN"))
        .otherwise(F.lit("ALLOWED"))
    )
    return checked.withColumn("label", label).drop("_public", "session_ok")


def audit_access(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    return label_requests(requests, sessions).select("request_seq", "label", "permission")


def effective_permissions(users: DataFrame) -> DataFrame:
    """One row per user and permission key: shown (defaults overlaid by stored) and granted."""
    keys = F.array(*[F.lit(k) for k in PERMISSION_KEYS])
    rows = users.select(F.col("id").alias("user_id"), "tenant_id", "role", "permissions",
                        F.explode(keys).alias("permission"))
    stored = F.col("permissions")
    present = F.coalesce(F.map_contains_key(stored, F.col("permission")), F.lit(False))
    shown_v = F.when(present, F.coalesce(stored[F.col("permission")], F.lit(False))).otherwise(
        role_default_key(F.col("role"), F.col("permission"))
    )
    return (
        rows.withColumn("shown", shown_v)
        .withColumn("granted", (F.col("role") == "owner") | F.col("shown"))
        .withColumn("default_value", role_default_key(F.col("role"), F.col("permission")))
    )


def permission_drift(users: DataFrame) -> DataFrame:
    """Users whose shown permissions differ from their current role's defaults."""
    return (
        effective_permissions(users)
        .filter(F.col("shown") != F.col("default_value"))
        .select("user_id", "tenant_id", "role", "permission", "default_value", "shown")
    )


def stale_claims(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose token role or permission claims disagree with the caller's stored account."""
    u = users.select(F.col("id").alias("_uid"), F.col("role").alias("_urole"), F.col("permissions").alias("_uperm"))
    joined = requests.filter(F.col("user_id").isNotNull()).join(u, F.col("user_id") == F.col("_uid"))
    diffs = []
    for k in PERMISSION_KEYS:
        claim = F.col("claims")[k]
        diffs.append(F.when(~claim.eqNullSafe(shown(F.col("_urole"), F.col("_uperm"), k)), F.lit(k)))
    keys = F.array_sort(F.filter(F.array(*diffs), lambda x: x.isNotNull()))
    role_differs = ~F.col("role").eqNullSafe(F.col("_urole"))
    return (
        joined.select("request_seq", "user_id", role_differs.alias("role_differs"), keys.alias("keys"))
        .filter(F.col("role_differs") | (F.size("keys") > 0))
    )


def _first_by_id(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest id (a partial aggregate, safe for hot keys)."""
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("id"))
    return df.groupBy(key).agg(picked.alias("_row"), F.count(F.lit(1)).alias("_matches")).select(
        key, "_matches", *[F.col("_row")[c].alias(c) for c in cols]
    )


def check_refreshes(requests: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Decide each refresh-token attempt against stored sessions and users."""
    body = J.parse(F.col("body"))
    tok = J.field(body, "refreshToken")
    dev = J.field(body, "deviceId")
    token = J.as_string(tok)
    invalid = ~(J.is_string(tok) & (F.length(token) >= 10)) | (dev.isNotNull() & ~J.is_nonempty_string(dev))
    req = requests.select(
        "request_seq", "received_at", invalid.alias("_invalid"),
        F.sha2(token, 256).alias("_hash"), J.as_string(dev).alias("_device"),
    )
    s = _first_by_id(
        sessions.withColumnRenamed("refresh_token_hash", "_hash"), "_hash",
        ["id", "user_id", "device_id", "last_seen_at", "revoked_at"],
    )
    u = users.select(F.col("id").alias("_uid"), F.col("status").alias("_ustatus"))
    joined = req.join(s, "_hash", "left").join(u, F.col("user_id") == F.col("_uid"), "left")
    status = (
        F.when(F.col("_invalid"), F.lit("INVALID"))
        .when(F.col("id").isNull(), F.lit("UNKNOWN_TOKEN"))
        .when(F.col("revoked_at").isNotNull(), F.lit("REVOKED"))
        .when(F.col("_uid").isNull() | ~F.coalesce(F.col("_ustatus") == "active", F.lit(False)),
              F.lit("USER_INACTIVE"))
        .when(F.col("_device").isNotNull() & F.col("device_id").isNotNull() & (F.col("_device") != F.col("device_id")),
              F.lit("DEVICE_MISMATCH"))
        .when(F.col("received_at") > F.col("last_seen_at") + session_ttl(), F.lit("EXPIRED"))
        .otherwise(F.lit("OK"))
    )
    return joined.select("request_seq", status.alias("status"),
                         F.when(~F.col("_invalid"), F.col("id")).alias("session_id"))


def session_validity(sessions: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Whether each session's refresh token would be accepted at ``as_of``, and why not."""
    at = F.lit(as_of)
    u = users.select(F.col("id").alias("_uid"), F.col("status").alias("_ustatus"))
    joined = sessions.join(u, F.col("user_id") == F.col("_uid"), "left")
    expires = F.col("last_seen_at") + session_ttl()
    reason = (
        F.when(F.col("revoked_at").isNotNull() & (F.col("revoked_at") <= at), F.lit("REVOKED"))
        .when(F.col("_uid").isNull() | ~F.coalesce(F.col("_ustatus") == "active", F.lit(False)),
              F.lit("USER_INACTIVE"))
        .when(at > expires, F.lit("EXPIRED"))
    )
    return joined.select(
        "id", "user_id", "tenant_id", reason.isNull().alias("valid"), reason.alias("reason"),
        expires.alias("expires_at"),
    )


def users_by_email(users: DataFrame, only_active: bool = False) -> DataFrame:
    """Users grouped by lower(email): match count and the smallest-id match."""
    rows = users.filter(F.col("status") == "active") if only_active else users
    rows = rows.withColumn("_email", F.lower(F.col("email")))
    return _first_by_id(rows, "_email", ["id", "tenant_id", "status"])


def resolve_login_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Which account each login attempt names (case-insensitive e-mail), and whether it may log in."""
    body = J.parse(F.col("body"))
    email = J.field(body, "email")
    has_secret = J.is_present_not_null(body, "password") | J.is_present_not_null(body, "pin")
    req = requests.select(
        "request_seq", J.is_string(email).alias("_is_str"),
        F.when(J.is_string(email), normalized_email(J.as_string(email))).alias("_email"),
        has_secret.alias("_secret"),
    )
    joined = req.join(users_by_email(users), "_email", "left")
    one = F.col("_matches") == 1
    status = (
        F.when(~F.col("_is_str"), F.lit("INVALID"))
        .when(F.col("_matches").isNull(), F.lit("UNKNOWN"))
        .when(F.col("_matches") > 1, F.lit("AMBIGUOUS"))
        .when(~F.coalesce(F.col("status") == "active", F.lit(False)), F.lit("DISABLED"))
        .when(~F.col("_secret"), F.lit("NO_SECRET"))
        .otherwise(F.lit("CANDIDATE"))
    )
    return joined.select(
        "request_seq", status.alias("status"),
        F.when(F.col("_is_str") & one, F.col("id")).alias("user_id"),
        F.when(F.col("_is_str") & one, F.col("tenant_id")).alias("tenant_id"),
    )


def issue_reset_tokens(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Reset-token issue decisions: the one active account with that e-mail gets a 30-minute token."""
    body = J.parse(F.col("body"))
    raw = J.as_string(J.field(body, "email"))
    req = requests.select(
        "request_seq", "received_at", is_email(raw).alias("_valid"),
        F.when(is_email(raw), normalized_email(raw)).alias("_email"),
    )
    joined = req.join(users_by_email(users, only_active=True), "_email", "left")
    status = (
        F.when(~F.col("_valid"), F.lit("INVALID"))
        .when(F.col("_matches").isNull(), F.lit("SKIPPED"))
        .when(F.col("_matches") > 1, F.lit("AMBIGUOUS"))
        .otherwise(F.lit("ISSUED"))
    )
    issued = status == "ISSUED"
    return joined.select(
        "request_seq", status.alias("status"),
        F.when(issued, F.col("id")).alias("user_id"),
        F.when(issued, F.col("tenant_id")).alias("tenant_id"),
        F.when(issued, F.col("received_at") + reset_ttl()).alias("expires_at"),
    )


def list_users(users: DataFrame) -> DataFrame:
    """Every tenant's staff list, newest account first, with stored permissions and no secrets."""
    from tilldesk.operators.ranking import segmented_position

    ranked = segmented_position(
        users.select("tenant_id", "id", "email", "name", "phone", "role", "status", "permissions", "created_at"),
        ["tenant_id"], [F.col("created_at").desc(), F.col("id").asc()],
    )
    return ranked.select("tenant_id", "position", "id", "email", "name", "phone", "role", "status", "permissions",
                         "created_at")


def profile_answers(labeled: DataFrame, users: DataFrame) -> DataFrame:
    """Answer allowed GET /v1/me requests with the caller's account and shown permissions."""
    u = users.select(
        F.col("id").alias("_uid"), F.col("tenant_id").alias("_utenant"), F.col("email").alias("_email"),
        F.col("name").alias("_name"), F.col("phone").alias("_phone"), F.col("role").alias("_role"),
        shown_map(F.col("role"), F.col("permissions")).alias("_perms"),
    )
    allowed = labeled.filter(F.col("label") == "ALLOWED")
    joined = allowed.join(u, (F.col("user_id") == F.col("_uid")) & (F.col("tenant_id") == F.col("_utenant")), "left")
    found = F.col("_uid").isNotNull()
    return joined.select(
        "request_seq",
        F.when(found, F.lit("OK")).otherwise(F.lit("NOT_FOUND")).alias("status"),
        F.when(found, F.col("_uid")).alias("user_id"),
        F.col("_email").alias("email"), F.col("_name").alias("name"), F.col("_phone").alias("phone"),
        F.col("_role").alias("role"), F.col("_perms").alias("permissions"),
    )
