import json
import random

from pyspark.sql import functions as F

from tests.helpers import T0, request, session_row, table
from tilldesk.operators import access, inventory
from tilldesk.sources.requests import with_route


def _sale(sid, items, tenant="T1", creator="U1", deleted=None):
    return {"id": sid, "tenant_id": tenant, "items": items if isinstance(items, str) else json.dumps(items),
            "payment_method": "cash", "created_by": creator, "deleted_at": deleted, "updated_seq": 1,
            "timestamp": T0, "total": 0, "tax": 0, "discount": 0}


def _line(pid, **q):
    return {"product": {"id": pid, "name": "x"}, **q}


def test_quantity_rules_and_shapes(spark):
    # Made-up sales, some with deliberately broken items JSON.
    sales = table(spark, "transactions", [
        _sale("a", [_line("p", quantityBase=0, quantity=3), _line("p", quantityBase=None, quantity=3),
                    _line("p", quantityBase="abc", quantity=3), _line(" q ", quantity=" 2 "),
                    _line("r", quantity=True), _line("s", quantity=-1), _line("t", quantity=1.5), 7,
                    _line("", quantity=1), {"product": {"id": 12}, "quantity": 2}]),
        _sale("b", json.dumps(json.dumps([_line("p", quantityBase=4)]))),
        _sale("c", '{"product": 1}'),
        _sale("d", '[{"product": {"id": "p"}, "quantity": 1'),
        _sale("e", "[]"),
    ])
    got = sorted((r.transaction_id, r.line_no, r.product_id, r.quantity)
                 for r in inventory.explode_sale_items(sales).collect())
    assert got == [("a", 1, "p", 3.0), ("a", 3, "q", 2.0), ("a", 4, "r", 1.0), ("a", 6, "t", 1.5),
                   ("a", 9, "12", 2.0), ("b", 0, "p", 4.0)]
    shapes = {r.id: (r.shape, r.line_count, r.usable_count, r.has_fraction)
              for r in inventory.audit_sale_items(sales, table(spark, "products", [])).collect()}
    assert shapes["a"] == ("ARRAY", 10, 5, True)
    assert shapes["b"] == ("STRING_ARRAY", 1, 1, False)
    assert shapes["c"][0] == "OTHER" and shapes["d"][0] == "INVALID" and shapes["e"] == ("ARRAY", 0, 0, False)


def _products(spark, stock):
    return table(spark, "products", [{"id": "p", "tenant_id": "T1", "name": "P", "stock": stock, "updated_seq": 3,
                                      "price": 0, "priority": 0}])


def test_restock_clamps_line_by_line(spark):
    lines = spark.createDataFrame(
        [("p", "T1", 3.0, 10, 0, T0, "U1"), ("p", "T1", 4.0, 10, 1, T0, "U1")],
        "product_id string, tenant_id string, quantity double, request_seq bigint, line_no int, "
        "received_at timestamp, user_id string")
    row = inventory.restock(_products(spark, -5), lines).first()
    assert (row.stock, row.updated_seq) == (4, 5)


def test_restock_matches_sequential_model(spark):
    rng = random.Random(7)
    rows, stocks = [], {}
    for pid in range(20):
        stocks[f"p{pid}"] = rng.randint(-20, 20)
    lines = []
    for seq in range(60):
        pid = f"p{rng.randrange(20)}"
        lines.append((pid, "T1", float(rng.randint(1, 9)), seq, rng.randint(0, 3), T0, f"U{seq}"))
    expect = dict(stocks)
    for pid, _, q, seq, ln, _, _ in sorted(lines, key=lambda x: (x[3], x[4])):
        expect[pid] = max(0, expect[pid] + int(q))
    products = table(spark, "products", [{"id": p, "tenant_id": "T1", "name": p, "stock": s, "updated_seq": 0}
                                         for p, s in stocks.items()])
    ldf = spark.createDataFrame(lines, "product_id string, tenant_id string, quantity double, request_seq bigint, "
                                       "line_no int, received_at timestamp, user_id string")
    got = {r.id: r.stock for r in inventory.restock(products, ldf).collect()}
    assert got == expect


def test_void_twice_restocks_once(spark):
    sales = table(spark, "transactions", [_sale("x1", [_line("p", quantityBase=2)])])
    reqs = table(spark, "api_requests", [request(1, "DELETE", "/v1/transactions/x1"),
                                         request(2, "DELETE", "/v1/transactions/x1")])
    sessions = table(spark, "device_sessions", [session_row()])
    reqs = with_route(reqs).withColumn("transaction_id", F.col("target_id"))
    labeled = access.label_requests(reqs, sessions, permission=F.lit("canDeleteTransactions"), require_created=False)
    lines = inventory.explode_sale_items(sales)
    decided = inventory.decide_voids(labeled, sales, lines.filter("quantity != floor(quantity)"))
    status = {r.request_seq: r.status for r in decided.collect()}
    assert status == {1: "VOIDED", 2: "NOT_FOUND"}
    voided = decided.filter("status = 'VOIDED'")
    v = voided.select(F.col("transaction_id").alias("_vid"), "request_seq", "received_at", "user_id")
    void_lines = lines.join(v, lines["transaction_id"] == v["_vid"]).drop("_vid")
    assert inventory.restock(_products(spark, 1), void_lines).first().stock == 3
    assert inventory.apply_voids(sales, voided).first().deleted_at is not None


def test_huge_quantities_fill_the_stock_and_stop_nothing(spark):
    # Made up: lines far beyond any stock, and a huge whole number that is no fraction.
    items = json.dumps([{"product": {"id": "p"}, "quantity": 9e18}] * 2 + [{"product": {"id": "q"}, "quantity": 1e30}])
    sales = table(spark, "transactions", [{"id": "s", "tenant_id": "T1", "items": items, "created_by": "U1"}, {"id": "t", "tenant_id": "T1", "created_by": "U1",
                  "items": json.dumps([{"product": {"id": "r"}, "quantity": 2}])}])
    products = table(spark, "products", [{"id": i, "tenant_id": "T1", "name": i, "stock": -5, "updated_seq": 1} for i in "pqr"])
    log = table(spark, "api_requests", [request(1, "DELETE", "/v1/transactions/s"), request(2, "DELETE", "/v1/transactions/t")])
    labeled = inventory.void_requests(log).withColumn("label", F.lit("ALLOWED"))
    decided, _, after = inventory.settle_voids(labeled, sales, products)
    assert {r.status for r in decided.collect()} == {"VOIDED"}
    assert {r.id: (r.stock, r.updated_seq) for r in after.collect()} == {"p": (2**31 - 1, 3), "q": (2**31 - 1, 2), "r": (0, 2)}
