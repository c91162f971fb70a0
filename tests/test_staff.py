"""Sellers that stand out from their colleagues, on hand-built rows (made up for the tests)."""

import math

import pytest

from tests.helpers import T0, table
from tilldesk.operators import staff


def _sales(user, count, tenant="T1", **cases):
    """``count`` sales of a seller; the first ones are cases of a habit."""
    plain = {"tenant_id": tenant, "created_by": user, "updated_by": "boss", "discount": 0, "is_edited": False, "is_backdated": False}
    special = {"own_voids": {"deleted_at": T0, "updated_by": user}, "discounts": {"discount": 5}, "edits": {"is_edited": True},
               "backdating": {"is_backdated": True}}
    return [{**plain, "id": f"{tenant}{user}{i}", **{k: v for habit, n in cases.items() if i < n for k, v in special[habit].items()}} for i in range(count)]


def test_only_clear_outliers_are_unusual(spark):
    people = {"boss": "owner", "thief": "cashier", "honest": "cashier", "new": "admin", "idle": "cashier"}
    users = [{"id": u, "tenant_id": "T1", "name": u, "role": r} for u, r in people.items()]
    users.append({"id": "alone", "tenant_id": "T2", "name": "alone", "role": "cashier"})
    sales = (
        _sales("boss", 300, own_voids=6, discounts=60) + _sales("thief", 200, own_voids=30, discounts=44) + _sales("honest", 250, own_voids=5, discounts=40, edits=3)
        + _sales("new", 2, own_voids=1) + _sales("alone", 50, "T2", own_voids=50) + _sales(None, 20, edits=20) + _sales("gone", 10, backdating=1)
        # Voided by the owner: no case of the seller's own voids.
        + [{**row, "id": "v" + row["id"], "deleted_at": T0} for row in _sales("honest", 40)]
    )
    found = {(r.user_id, r.habit): r for r in staff.unusual_sellers(table(spark, "users", users), table(spark, "transactions", sales)).collect()}
    assert len(found) == 5 * len(staff.HABITS) and {k for k, r in found.items() if r.unusual} == {("thief", "own_voids")}
    thief, honest = found["thief", "own_voids"], found["honest", "own_voids"]
    assert (thief.sales, thief.cases, thief.other_sales, thief.rate, thief.other_rate) == (200, 30, 602, 0.15, 12 / 602)
    angle = lambda x, n: 2 * math.asin(math.sqrt((x + 0.375) / (n + 0.75)))
    assert thief.distance == pytest.approx((angle(30, 200) - angle(12, 602)) / math.sqrt(1 / 200.5 + 1 / 602.5))
    assert (honest.sales, honest.cases) == (290, 5)
    assert found["idle", "edits"].distance is None and found["idle", "edits"].rate is None and found["alone", "own_voids"].distance is None
