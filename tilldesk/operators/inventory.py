"""Sale lines, voids and restocking.

A sale stores its lines as JSON text. ``explode_sale_items`` turns every sale
into its usable lines (product id and base quantity) with JVM-side variant
functions. Voids are decided per sale (the first eligible request wins) and
restocking is a per-product partial aggregate: since every quantity is
positive, clamping at zero after each line equals
``max(0, stock + first) + (sum - first)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldesk.functions import jsonbody as J
from tilldesk.functions.text import js_trim

#: Stock is a 32-bit number; a return of more than fits stops there.
MAX_STOCK = 2**31 - 1

# A decimal number as JavaScript's Number() reads trimmed text.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _text_is_json_string(items: Column) -> Column:
    """Whether JSON text holds a string at top level (its first non-blank character is a quote)."""
    return F.coalesce(items.rlike(r'^[ \t\n\r]*"'), F.lit(False))


def items_value(items: Column) -> Column:
    """Parsed items: JSON text, or JSON text holding a JSON string that is parsed once more."""
    v = F.try_parse_json(items)
    inner = F.try_parse_json(F.try_variant_get(v, "$", "string"))
    return F.when(_text_is_json_string(items), inner).otherwise(v)


def items_shape(items: Column) -> Column:
    v = F.try_parse_json(items)
    inner = F.try_parse_json(F.try_variant_get(v, "$", "string"))
    return (
        F.when(v.isNull(), F.lit("INVALID"))
        .when(J.is_array(v), F.lit("ARRAY"))
        .when(_text_is_json_string(items) & J.is_array(inner), F.lit("STRING_ARRAY"))
        .otherwise(F.lit("OTHER"))
    )


def _quantity(e: Column) -> Column:
    qb = F.variant_get(e, "$.quantityBase", "variant")
    q = F.when(qb.isNotNull() & ~F.is_variant_null(qb), qb).otherwise(F.variant_get(e, "$.quantity", "variant"))
    text = js_trim(J.as_string(q))
    from_text = F.when(text == "", F.lit(0.0)).when(text.rlike(_DECIMAL), text.cast("double"))
    return (
        F.when(J.is_number(q), J.as_double(q))
        .when(J.is_boolean(q), F.when(J.as_boolean(q), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(J.is_string(q), from_text)
    )


def _usable_lines(tx: DataFrame, *keep: str) -> DataFrame:
    arr = F.try_variant_get(items_value(F.col("items")), "$", "array<variant>")
    lines = tx.select(
        F.col("id").alias("transaction_id"), "tenant_id", *keep, F.posexplode(arr).alias("line_no", "e")
    )
    pid = js_trim(F.try_variant_get(F.variant_get(F.col("e"), "$.product.id", "variant"), "$", "string"))
    q = _quantity(F.col("e"))
    return (
        # An element that is not an object has no product.id, so the id test below also drops it.
        lines.select("transaction_id", "tenant_id", F.col("line_no").cast("int"), pid.alias("product_id"),
                q.alias("quantity"), *keep, "e")
        .filter(F.col("product_id").isNotNull() & (F.col("product_id") != "")
                & F.col("quantity").isNotNull() & ~F.isnan("quantity")
                & (F.col("quantity") < F.lit(float("inf"))) & (F.col("quantity") > 0))
    )


def explode_sale_items(tx: DataFrame, *keep: str) -> DataFrame:
    """One row per usable line of every sale: (transaction_id, tenant_id, line_no, product_id, quantity), and ``keep``."""
    return _usable_lines(tx, *keep).drop("e")


def is_fractional(quantity: Column) -> Column:
    """Whether a finite quantity is not a whole number, however large it is."""
    return quantity % 1 != 0


def product_sales(products: DataFrame, tx: DataFrame) -> DataFrame:
    """What every live product has sold in live sales of its shop: quantity, revenue, sales and the latest moment.

    Lines are summed per sale and product first, so a best seller is spread over many tasks.
    """
    subtotal = F.variant_get("e", "$.subtotal", "variant")
    revenue = F.when(J.is_number(subtotal), J.as_double(subtotal)).otherwise(0.0)
    per_sale = _usable_lines(tx.where("deleted_at is null"), "timestamp").groupBy("tenant_id", "product_id", "transaction_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(revenue).alias("revenue"), F.max("timestamp").alias("at"))
    sold = per_sale.groupBy("tenant_id", "product_id").agg(
        F.sum("quantity").alias("sold_quantity"), F.sum("revenue").alias("revenue"), F.count("*").alias("sale_count"),
        F.max("at").alias("last_sold_at"))
    live = products.where("deleted_at is null").select(F.col("id").alias("product_id"), "tenant_id", "name", "stock")
    return live.join(sold, ["tenant_id", "product_id"], "left").select(
        "product_id", "tenant_id", "name", "stock", F.coalesce("sold_quantity", F.lit(0.0)).alias("sold_quantity"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"),
        "last_sold_at")


def cross_tenant_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is not in the sale's own tenant catalog (product ids are unique)."""
    p = products.select(F.col("id").alias("product_id"), F.col("tenant_id").alias("_ptenant"))
    joined = lines.join(p, "product_id", "left")
    foreign = joined.filter(F.col("_ptenant").isNull() | (F.col("_ptenant") != F.col("tenant_id")))
    other = F.col("_ptenant").isNotNull()
    return foreign.select(
        "transaction_id", "line_no", "product_id",
        F.when(other, F.lit("OTHER_TENANT")).otherwise(F.lit("UNKNOWN")).alias("kind"),
        F.when(other, F.col("_ptenant")).alias("other_tenant_id"),
    )


def audit_sale_items(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale: shape of the items JSON, line count, usable lines, fractional lines and foreign lines."""
    # One pass over the lines: each line learns its product's tenant, then one aggregate per sale.
    p = products.select(F.col("id").alias("product_id"), F.col("tenant_id").alias("_ptenant"))
    lines = explode_sale_items(tx).join(p, "product_id", "left")
    foreign_line = F.col("_ptenant").isNull() | (F.col("_ptenant") != F.col("tenant_id"))
    usable = lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_usable"),
        F.max(is_fractional(F.col("quantity")).cast("int")).alias("_frac"),
        F.sum(foreign_line.cast("int")).alias("_foreign"),
    )
    shape = items_shape(F.col("items"))
    arr = F.try_variant_get(items_value(F.col("items")), "$", "array<variant>")
    base = tx.select(
        F.col("id"), "tenant_id", shape.alias("shape"),
        F.when(shape.isin("ARRAY", "STRING_ARRAY"), F.size(arr)).otherwise(F.lit(0)).cast("int").alias("line_count"),
    )
    return (
        base.join(usable, base["id"] == usable["transaction_id"], "left")
        .select(
            "id", "tenant_id", "shape", "line_count",
            F.coalesce(F.col("_usable"), F.lit(0)).cast("int").alias("usable_count"),
            F.coalesce(F.col("_frac") == 1, F.lit(False)).alias("has_fraction"),
            F.coalesce(F.col("_foreign"), F.lit(0)).cast("int").alias("foreign_count"),
        )
    )


def restock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return voided line quantities to live products of the sale's tenant, clamped at zero per line.

    ``lines`` carries tenant_id, product_id, quantity, the ordering columns
    request_seq and line_no, and received_at and user_id of the void. Each
    product's lines reduce to a partial aggregate; the products table is then
    updated through one left join on the product id.
    """
    order = F.struct(F.col("request_seq"), F.col("line_no"))
    # Whatever exceeds twice the largest stock fills it, so larger quantities need not be told apart.
    lines = lines.withColumn("quantity", F.least("quantity", F.lit(2.0 * MAX_STOCK + 2)))
    per_product = lines.groupBy("product_id", "tenant_id").agg(
        F.min_by(F.col("quantity"), order).alias("_first"),
        F.sum("quantity").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col("received_at"), order).alias("_at"),
        F.max_by(F.col("user_id"), order).alias("_by"),
    )
    p = products.alias("p")
    joined = p.join(
        per_product.alias("r"),
        (F.col("p.id") == F.col("r.product_id")) & (F.col("p.tenant_id") == F.col("r.tenant_id"))
        & F.col("p.deleted_at").isNull(),
        "left",
    )
    hit = F.col("r._n").isNotNull()
    first = F.col("r._first").cast("long")
    rest = (F.col("r._sum") - F.col("r._first")).cast("long")
    new_stock = F.greatest(F.lit(0).cast("long"), F.col("p.stock").cast("long") + first) + rest
    out = []
    for c in products.columns:
        if c == "stock":
            out.append(F.when(hit, F.least(new_stock, F.lit(MAX_STOCK)).cast("int")).otherwise(F.col("p.stock")).alias(c))
        elif c == "updated_seq":
            out.append(F.when(hit, F.col("p.updated_seq") + F.col("r._n")).otherwise(F.col("p.updated_seq")).alias(c))
        elif c == "updated_at":
            out.append(F.when(hit, F.col("r._at")).otherwise(F.col("p.updated_at")).alias(c))
        elif c == "updated_by":
            out.append(F.when(hit, F.col("r._by")).otherwise(F.col("p.updated_by")).alias(c))
        else:
            out.append(F.col(f"p.{c}").alias(c))
    return joined.select(*out)


VOID_PREFIX = "/v1/transactions/"


def void_requests(requests: DataFrame) -> DataFrame:
    """DELETE /v1/transactions/{id} requests with ``transaction_id``: the rest of the path, percent-decoded."""
    from tilldesk.functions.text import url_decode_path
    from tilldesk.sources.requests import path_part

    p = path_part(F.col("path"))
    rest = F.substring(p, len(VOID_PREFIX) + 1, 1 << 30)
    return requests.filter((F.col("method") == "DELETE") & p.startswith(VOID_PREFIX) & (F.length(rest) > 0)) \
        .withColumn("transaction_id", url_decode_path(rest))


def decide_voids(requests: DataFrame, tx: DataFrame, fractional_sales: DataFrame) -> DataFrame:
    """Status of every sale-void request, processed in request_seq order.

    ``requests`` carries request_seq, transaction_id (decoded from the path),
    tenant_id, user_id, role and ``label`` (UNAUTHORIZED / FORBIDDEN /
    ALLOWED). A request is eligible when allowed and a live sale with that id
    in the caller's tenant is in its scope (owners: any; others: their own).
    The first eligible request of a sale voids it unless the sale has a
    fractional line; later ones find it deleted (NOT_FOUND).
    """
    sales = tx.filter(F.col("deleted_at").isNull()).select(
        F.col("id").alias("_sid"), F.col("tenant_id").alias("_stenant"), F.col("created_by").alias("_screator")
    )
    frac = fractional_sales.select(F.col("transaction_id").alias("_fid")).distinct()
    r = requests.join(
        sales,
        (F.col("transaction_id") == F.col("_sid")) & (F.col("tenant_id") == F.col("_stenant")),
        "left",
    ).join(frac, F.col("_sid") == F.col("_fid"), "left")
    in_scope = F.col("_sid").isNotNull() & ((F.col("role") == "owner") | (F.col("_screator") == F.col("user_id")))
    eligible = (F.col("label") == "ALLOWED") & F.coalesce(in_scope, F.lit(False))
    invalid_qty = F.col("_fid").isNotNull()
    r = r.withColumn("_eligible", eligible).withColumn("_invalid", invalid_qty)
    # The earliest eligible request per sale, as a partial aggregate (safe when one sale gets many requests).
    firsts = (
        r.filter(F.col("_eligible") & ~F.col("_invalid"))
        .groupBy(F.col("_sid").alias("_first_sid"))
        .agg(F.min("request_seq").alias("_first_seq"))
    )
    r = r.join(firsts, F.col("_sid") == F.col("_first_sid"), "left")
    status = (
        F.when(F.col("label") != "ALLOWED", F.col("label"))
        .when(~F.col("_eligible"), F.lit("NOT_FOUND"))
        .when(F.col("_invalid"), F.lit("INVALID_QUANTITY"))
        .when(F.col("request_seq") == F.col("_first_seq"), F.lit("VOIDED"))
        .otherwise(F.lit("NOT_FOUND"))
    )
    return r.withColumn("status", status).drop(
        "_sid", "_stenant", "_screator", "_fid", "_eligible", "_invalid", "_first_sid", "_first_seq"
    )


def apply_voids(tx: DataFrame, voided: DataFrame) -> DataFrame:
    """Soft-delete voided sales: deleted_at = updated_at = received_at, updated_by = caller, version + 1."""
    v = voided.select(F.col("transaction_id").alias("_vid"), F.col("received_at").alias("_at"),
                      F.col("user_id").alias("_by"))
    joined = tx.join(v, tx["id"] == v["_vid"], "left")
    hit = F.col("_vid").isNotNull()
    out = []
    for c in tx.columns:
        if c in ("deleted_at", "updated_at"):
            out.append(F.when(hit, F.col("_at")).otherwise(F.col(c)).alias(c))
        elif c == "updated_by":
            out.append(F.when(hit, F.col("_by")).otherwise(F.col(c)).alias(c))
        elif c == "updated_seq":
            out.append(F.when(hit, F.col(c) + 1).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def voided_lines(labeled: DataFrame, tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decided void requests, usable lines of the voided sales with their request); only named sales' items are read."""
    named = tx.join(labeled.select(F.col("transaction_id").alias("id")).distinct(), "id", "left_semi")
    lines = explode_sale_items(named)
    decided = decide_voids(labeled, named, lines.filter(is_fractional(F.col("quantity"))).select("transaction_id"))
    voided = decided.filter(F.col("status") == "VOIDED")
    return decided, lines.join(voided.select("transaction_id", "request_seq", "received_at", "user_id"), "transaction_id")


def settle_voids(labeled: DataFrame, tx: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(decided void requests, sales, products) after all labelled void requests."""
    decided, lines = voided_lines(labeled, tx)
    return decided, apply_voids(tx, decided.filter(F.col("status") == "VOIDED")), restock(products, lines)
