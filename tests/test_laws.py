import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from tests.helpers import request, session_row, table
from tilldesk.operators import access, ranking

UTC = dt.timezone.utc


def test_global_and_segmented_positions_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"g{rng.randrange(4)}", rng.randrange(5), f"id{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, id string").repartition(7)
    got = {r.id: r.position for r in ranking.global_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()}
    want = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[2])))}
    assert got == want
    seg = ranking.segmented_position(df, ["g"], [F.col("v").desc(), F.col("id").asc()]).collect()
    want_seg = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))):
            want_seg[r[2]] = i + 1
    assert {r.id: r.position for r in seg} == want_seg


def _signup_model(reqs, taken_e, taken_n):
    ok_e, ok_n, out = set(taken_e), set(taken_n), {}
    for seq, e, n in sorted(reqs):
        if e in ok_e:
            out[seq] = "EMAIL_TAKEN"
        elif n in ok_n:
            out[seq] = "TENANT_NAME_TAKEN"
        else:
            out[seq] = "OK"
            ok_e.add(e)
            ok_n.add(n)
    return out


def test_owner_grant_and_refresh_expiry_edge(spark):
    users = table(spark, "users", [{"id": "U1", "tenant_id": "T1", "email": "o@x.test", "name": "o", "role": "owner",
                                    "status": "active", "permissions": {"canViewReports": False}}])
    row = access.effective_permissions(users).filter("permission = 'canViewReports'").first()
    assert (row.shown, row.granted) == (False, True)
    seen = dt.datetime(2025, 1, 1, tzinfo=UTC)
    limit = seen + dt.timedelta(days=30)
    token = "tok-made-up-0001"  # a made-up refresh token for the test
    sessions = table(spark, "device_sessions", [{**session_row(), "last_seen_at": seen,
                                                 "refresh_token_hash": hashlib.sha256(token.encode()).hexdigest()}])
    reqs = table(spark, "api_requests", [
        request(1, "POST", "/v1/auth/refresh", {"refreshToken": token}, at=limit),
        request(2, "POST", "/v1/auth/refresh", {"refreshToken": token}, at=limit + dt.timedelta(microseconds=1)),
    ])
    got = {r.request_seq: r.status for r in access.check_refreshes(reqs, sessions, users).collect()}
    assert got == {1: "OK", 2: "EXPIRED"}


def test_ranking_keeps_every_row_of_large_groups(spark):
    """Columns beyond the sort keys and many partitions must not change which rows are ranked."""
    n = 1_200_000
    rows = spark.range(n).repartition(7).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), "id", F.sha2(F.col("id").cast("string"), 256).alias("note"))
    ranked = ranking.segmented_position(rows, ["g"], [F.col("v").desc(), F.col("id").asc()])
    found = ranked.groupBy("g").agg(
        F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.min("position").alias("a"), F.max("position").alias("b")).collect()
    assert sorted((r.n, r.d, r.a, r.b) for r in found) == [(n // 3, n // 3, 1, n // 3)] * 3
