"""Sessions and passwords that logged requests create, from the values the server issued for each request.

The server draws ids, token hashes and password hashes before it decides a request (``issued_credentials``), so a
result names the same session, shop or user in every table and in every run. A request without such a row changes
nothing. Each account's requests form an ordered chain: a password that one request sets is what the next one finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilldesk.functions import jsonbody as J
from tilldesk.functions.text import normalized_email


def opened_sessions(signups: DataFrame, logins: DataFrame, changes: DataFrame, requests: DataFrame, issued: DataFrame) -> DataFrame:
    """One row per request that opens a session.

    ``signups`` are accepted sign-ups (request_seq), ``logins`` and ``changes`` accepted logins and own password changes
    (request_seq, tenant_id, user_id); ``requests`` holds their received_at and body.
    """
    nobody = F.lit(None).cast("string")
    openers = signups.select("request_seq", F.lit("SIGN_UP").alias("kind"), nobody.alias("tenant_id"), nobody.alias("user_id"))
    for kind, accepted in (("LOGIN", logins), ("PASSWORD_CHANGE", changes)):
        openers = openers.unionByName(accepted.select("request_seq", F.lit(kind).alias("kind"), "tenant_id", "user_id"))
    device = J.as_string(J.field(J.parse(F.col("body")), "deviceId"))
    sent = requests.select("request_seq", "received_at", F.when(device != "", device).alias("device_id"))
    return openers.join(issued, "request_seq").join(sent, "request_seq").select(
        "request_seq", "kind", F.col("new_session_id").alias("session_id"), F.coalesce("tenant_id", "new_tenant_id").alias("tenant_id"),
        F.coalesce("user_id", "new_user_id").alias("user_id"), "device_id", F.col("new_token_hash").alias("refresh_token_hash"),
        F.col("received_at").alias("created_at"))


def session_rows(opened: DataFrame) -> DataFrame:
    """Opened sessions as rows of the sessions table."""
    return opened.select(
        F.col("session_id").alias("id"), "tenant_id", "user_id", "device_id", "refresh_token_hash", "created_at",
        F.col("created_at").alias("last_seen_at"), F.lit(None).cast("timestamp").alias("revoked_at"))


def own_changes(labeled: DataFrame, issued: DataFrame, users: DataFrame) -> DataFrame:
    """Admitted password changes with the right old secret whose caller is an active user of the shop; adds ``has_password``."""
    active = users.where("status = 'active'").select(
        F.col("id").alias("user_id"), "tenant_id", F.col("password_hash").isNotNull().alias("has_password"))
    admitted = labeled.where("label = 'ALLOWED'").select("request_seq", "received_at", "tenant_id", "user_id", "body")
    return admitted.join(issued.where("secret_ok").select("request_seq"), "request_seq").join(active, ["user_id", "tenant_id"])


def password_changes(own: DataFrame, resets: DataFrame, forced: DataFrame, issued: DataFrame, users: DataFrame) -> DataFrame:
    """request_seq, kind, received_at, user_id, tenant_id, token_id, revokes and password_hash of each accepted change.

    ``own`` comes from ``own_changes``, ``resets`` are successful resets by code, ``forced`` the operator's requests. An
    own change needs a password to begin with: a stored one, or one that an earlier reset or forced change has set.
    """
    body = J.parse(F.col("body"))
    one = users.groupBy(F.lower("email").alias("_email")).agg(F.count("*").alias("_n"), F.min(F.struct("id", "tenant_id")).alias("_u")).where("_n = 1")
    flag = J.field(body, "revokeSessions")
    keeps = F.coalesce(J.is_boolean(flag) & ~J.as_boolean(flag), F.lit(False))
    no_token = F.lit(None).cast("string").alias("token_id")
    given = forced.select("request_seq", "received_at", normalized_email(J.as_string(J.field(body, "email"))).alias("_email"), (~keeps).alias("revokes")).join(
        one, "_email").select("request_seq", F.lit("FORCED").alias("kind"), "received_at", F.col("_u.id").alias("user_id"), F.col("_u.tenant_id").alias("tenant_id"), no_token, "revokes")
    known = users.select(F.col("id").alias("user_id"), "tenant_id")
    given = given.unionByName(resets.join(known, ["user_id", "tenant_id"]).select(
        "request_seq", F.lit("RESET").alias("kind"), "received_at", "user_id", "tenant_id", "token_id", F.lit(True).alias("revokes")))
    given = given.join(issued.select("request_seq", "new_password_hash"), "request_seq")
    first = given.groupBy("user_id").agg(F.min("request_seq").alias("_first"))
    ready = own.join(first, "user_id", "left").where(F.col("has_password") | (F.col("_first") < F.col("request_seq")))
    changed = ready.join(issued.select("request_seq", "new_password_hash"), "request_seq").select(
        "request_seq", F.lit("OWN").alias("kind"), "received_at", "user_id", "tenant_id", no_token, F.lit(True).alias("revokes"), "new_password_hash")
    return given.unionByName(changed).withColumnRenamed("new_password_hash", "password_hash")


def changed_users(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """Users with their last password, and ``changes``, how many requests set one."""
    last = accepted.groupBy(F.col("user_id").alias("_uid")).agg(
        F.count("*").alias("changes"), F.max_by("password_hash", "request_seq").alias("_hash"), F.max_by("received_at", "request_seq").alias("_at"))
    new = {"password_hash": F.coalesce("_hash", "password_hash"), "updated_at": F.coalesce("_at", "updated_at")}
    return users.join(last, users["id"] == last["_uid"], "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in users.columns], F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"))


def sessions_after_changes(sessions: DataFrame, accepted: DataFrame, requests: DataFrame, issued: DataFrame) -> DataFrame:
    """The sessions table after accepted password changes.

    A change revokes the user's open sessions. An own change then opens a session, which the user's next change revokes.
    """
    later = Window.partitionBy("user_id").orderBy("request_seq").rowsBetween(1, Window.unboundedFollowing)
    ended = accepted.withColumn("_next", F.first(F.when(F.col("revokes"), F.col("received_at")), ignorenulls=True).over(later))
    own = ended.where("kind = 'OWN'")
    opened = opened_sessions(own.limit(0), own.limit(0), own, requests, issued)
    opened = session_rows(opened.join(sessions.select(F.col("id").alias("session_id")), "session_id", "left_anti")).join(
        own.join(issued, "request_seq").select(F.col("new_session_id").alias("id"), "_next"), "id").withColumn("revoked_at", F.col("_next")).drop("_next")
    first = accepted.where("revokes").groupBy(F.col("user_id").alias("_uid")).agg(F.min_by("received_at", "request_seq").alias("_at"))
    kept = sessions.join(first, sessions["user_id"] == first["_uid"], "left").select(
        *[F.coalesce("revoked_at", "_at").alias(c) if c == "revoked_at" else F.col(c) for c in sessions.columns])
    return kept.unionByName(opened.select(*sessions.columns))
