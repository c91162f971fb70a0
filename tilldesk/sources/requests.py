"""The API request log as a source.

The log shipper delivers at least once, so a request may appear twice with
the same ``request_seq``; every job reads the log through ``distinct_requests``.
Route-driven jobs filter by method and route first (a pushed-down scan
predicate on ``method`` and ``path``) and deduplicate only what they keep,
so the shuffle carries only the requests the job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldesk.functions.text import url_decode_form, url_decode_path
from tilldesk.sources.tables import load_table

# Route templates with one id segment, in match order (the longer first).
ID_ROUTES = (
    ("/v1/users/", "/revoke-sessions", "/v1/users/:id/revoke-sessions"),
    ("/v1/transactions/", "", "/v1/transactions/:id"),
    ("/v1/products/", "", "/v1/products/:id"),
    ("/v1/categories/", "", "/v1/categories/:id"),
    ("/v1/users/", "", "/v1/users/:id"),
)

# Fixed words that sit where an id could and are not ids.
FIXED_SEGMENTS = ("upload-image", "delete-image", "count")


def path_part(path: Column) -> Column:
    """The path before the first '?'."""
    return F.substring_index(path, "?", 1)


def query_part(path: Column) -> Column:
    """The query string after the first '?', or null when there is none."""
    pos = F.instr(path, "?")
    return F.when(pos > 0, F.substring(path, pos + 1, 1 << 30))


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_seq: copies of a delivery are identical, so any one is kept."""
    return log.dropDuplicates(["request_seq"])


def load_requests(spark: SparkSession, base: str, method: str | None = None,
                  routes: tuple[str, ...] | None = None, prefixes: tuple[str, ...] | None = None) -> DataFrame:
    """Deduplicated request log, narrowed to one method and exact routes or route prefixes."""
    log = load_table(spark, base, "api_requests")
    cond = F.lit(True)
    if method is not None:
        cond = cond & (F.col("method") == method)
    match = None
    p = path_part(F.col("path"))
    if routes:
        # The prefix test reaches the Parquet scan as a pushed filter; the exact test follows it.
        pushable = None
        for r in routes:
            one = F.col("path").startswith(r)
            pushable = one if pushable is None else (pushable | one)
        match = pushable & p.isin(*routes)
    if prefixes:
        pm = None
        for pre in prefixes:
            one = F.col("path").startswith(pre)
            pm = one if pm is None else (pm | one)
        match = pm if match is None else (match | pm)
    if match is not None:
        cond = cond & match
    return distinct_requests(log.filter(cond))


def route_template(path: Column) -> tuple[Column, Column]:
    """(route, raw id segment) for a path without its query string."""
    route = path
    raw_id = F.lit(None).cast("string")
    for prefix, suffix, template in reversed(ID_ROUTES):
        if suffix:
            middle = F.substring(path, len(prefix) + 1, 1 << 30)
            seg = F.substring(middle, 1, F.length(middle) - len(suffix))
            hit = path.startswith(prefix) & path.endswith(suffix) & (F.length(path) > len(prefix) + len(suffix)) \
                & ~F.contains(seg, F.lit("/"))
        else:
            seg = F.substring(path, len(prefix) + 1, 1 << 30)
            hit = path.startswith(prefix) & (F.length(seg) > 0) & ~F.contains(seg, F.lit("/")) \
                & ~seg.isin(*FIXED_SEGMENTS)
        route = F.when(hit, F.lit(template)).otherwise(route)
        raw_id = F.when(hit, seg).otherwise(raw_id)
    return route, raw_id


def query_params(query: Column) -> Column:
    """Decode a query string into map<string,string>; first value wins; null without a query."""
    pairs = F.split(query, "&")
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            url_decode_form(F.substring_index(p, "=", 1)).alias("key"),
            F.when(F.instr(p, "=") > 0, url_decode_form(F.substring(p, F.instr(p, "=") + 1, 1 << 30)))
            .otherwise(F.lit("")).alias("value"),
        ),
    )
    first_only = F.filter(
        entries,
        lambda e, i: ~F.array_contains(F.slice(F.transform(entries, lambda x: x["key"]), 1, i), e["key"]) | (i == 0),
    )
    return F.when(query.isNotNull(), F.map_from_entries(first_only))


def with_route(log: DataFrame) -> DataFrame:
    """Add route, target_id (percent-decoded id segment) and params to request rows."""
    p = path_part(F.col("path"))
    route, raw_id = route_template(p)
    return (
        log.withColumn("route", route)
        .withColumn("target_id", url_decode_path(raw_id))
        .withColumn("params", query_params(query_part(F.col("path"))))
    )
