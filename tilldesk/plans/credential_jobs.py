"""Jobs that write what logged sign-ups, logins and password changes create, over a folder of table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldesk.operators import access, accounts, credentials
from tilldesk.plans.account_jobs import signup_outcomes
from tilldesk.session import prepare
from tilldesk.sources.requests import load_requests
from tilldesk.sources.sinks import write_snapshot
from tilldesk.sources.tables import load_table

SIGN_UP, LOGIN, CHANGE = "/v1/auth/register", "/v1/auth/login", "/v1/me/change-password"


def _own_changes(spark: SparkSession, base: str) -> DataFrame:
    labeled = access.label_requests(load_requests(spark, base, "POST", routes=(CHANGE,)), load_table(spark, base, "device_sessions"))
    return credentials.own_changes(labeled, load_table(spark, base, "issued_credentials"), load_table(spark, base, "users"))


def opened_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every session that a logged sign-up, login or password change opens."""
    prepare(spark)
    issued = load_table(spark, base, "issued_credentials")
    tried = access.resolve_login_requests(load_requests(spark, base, "POST", routes=(LOGIN,)), load_table(spark, base, "users"))
    logins = tried.where("status = 'CANDIDATE'").join(issued.where("secret_ok").select("request_seq"), "request_seq")
    return credentials.opened_sessions(
        signup_outcomes(spark, base).where("status = 'OK'"), logins, _own_changes(spark, base).where("has_password"),
        load_requests(spark, base, "POST", routes=(SIGN_UP, LOGIN, CHANGE)), issued)


def write_opened_sessions(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write sessions, users and shops after all logged sign-ups, logins and password changes.

    Sessions, shops and users that the tables already hold are not added again, so a rerun over the result adds nothing.
    """
    opened = opened_sessions(spark, base)
    shops, owners = accounts.onboarding_rows(signup_outcomes(spark, base), load_table(spark, base, "issued_credentials"))
    stored = {name: load_table(spark, base, name) for name in ("tenants", "users", "device_sessions")}
    seen = opened.where("kind = 'LOGIN'").groupBy(F.col("user_id").alias("_uid")).agg(F.max("created_at").alias("_at"))
    stamped = {c: F.greatest(c, "_at") for c in ("last_login_at", "updated_at")}
    users = stored["users"].unionByName(owners).join(seen, F.col("id") == F.col("_uid"), "left").select(
        *[stamped.get(c, F.col(c)).alias(c) for c in stored["users"].columns])
    fresh = credentials.session_rows(opened).join(stored["device_sessions"].select("id"), "id", "left_anti")
    write_snapshot({
        "tenants": stored["tenants"].unionByName(shops), "users": users,
        "device_sessions": stored["device_sessions"].unionByName(fresh.select(*stored["device_sessions"].columns)),
    }, out_dir)


def _accepted_changes(spark: SparkSession, base: str) -> DataFrame:
    attempts = load_requests(spark, base, "POST", routes=("/v1/auth/reset-password",))
    resets = accounts.redeem_reset_tokens(attempts, load_table(spark, base, "password_reset_tokens")).where("status = 'OK'")
    forced = load_requests(spark, base, "POST", routes=("/v1/internal-admin/users/force-password",))
    return credentials.password_changes(
        _own_changes(spark, base), resets, forced, load_table(spark, base, "issued_credentials"), load_table(spark, base, "users"))


def apply_password_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every account's password hash after all logged changes, resets by code and forced resets."""
    prepare(spark)
    users = credentials.changed_users(load_table(spark, base, "users"), _accepted_changes(spark, base))
    return users.select("id", "password_hash", "updated_at", "changes")


def write_password_changes(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write users, reset tokens and sessions after all logged password changes."""
    prepare(spark)
    accepted = _accepted_changes(spark, base)
    sessions = load_table(spark, base, "device_sessions")
    write_snapshot({
        "users": credentials.changed_users(load_table(spark, base, "users"), accepted).drop("changes"),
        "password_reset_tokens": accounts.mark_tokens_used(load_table(spark, base, "password_reset_tokens"), accepted.where("kind = 'RESET'")),
        "device_sessions": credentials.sessions_after_changes(
            sessions, accepted, load_requests(spark, base, "POST", routes=(CHANGE,)), load_table(spark, base, "issued_credentials")),
    }, out_dir)
