"""Daily totals and product sales on hand-built rows (all made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal

from tests.helpers import T0, table
from tilldesk.operators import inventory


def _sale(sid, total=10, method="cash", at=T0, items=(), **extra):
    return {"id": sid, "tenant_id": "T1", "total": total, "tax": 1, "discount": 0, "payment_method": method, "timestamp": at,
            "items": json.dumps(list(items)), **extra}


def test_product_sales(spark):
    line = lambda pid, quantity, subtotal: {"product": {"id": pid}, "quantity": quantity, "subtotal": subtotal}
    sales = [_sale("a", items=[line("p1", 2, 20), line("p1", 1, "10"), line("other", 1, 5)]),
             _sale("b", at=T0 + dt.timedelta(hours=1), items=[line("p1", 1.5, 15.5)]),
             _sale("c", items=[line("p1", 9, 90)], deleted_at=T0)]
    products = [{"id": p, "tenant_id": "T1", "name": p, "stock": 3} for p in ("p1", "p2")]
    products.append({"id": "p3", "tenant_id": "T1", "name": "gone", "stock": 0, "deleted_at": T0})
    found = inventory.product_sales(table(spark, "products", products), table(spark, "transactions", sales))
    rows = {r.product_id: r for r in found.collect()}
    assert set(rows) == {"p1", "p2"}
    assert (rows["p1"].sold_quantity, rows["p1"].revenue, rows["p1"].sale_count) == (4.5, 35.5, 2)
    assert rows["p1"].last_sold_at is not None and rows["p2"].last_sold_at is None and rows["p2"].sale_count == 0
