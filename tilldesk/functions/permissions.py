"""Role-based permissions as Column expressions.

A user's effective permission is the role default overlaid with the stored
(or token-claimed) map. Owners pass every check whatever the map says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine permission keys, in the order the data model declares them.
PERMISSION_KEYS = (
    "canManageCashiers",
    "canManageProducts",
    "canManageCategories",
    "canManageDiscounts",
    "canManageCustomers",
    "canEditTransactions",
    "canDeleteTransactions",
    "canAddExpenses",
    "canViewReports",
)

# What a cashier (and any role other than owner or admin) may do by default.
CASHIER_DEFAULTS = {
    "canManageCashiers": False,
    "canManageProducts": True,
    "canManageCategories": True,
    "canManageDiscounts": False,
    "canManageCustomers": False,
    "canEditTransactions": True,
    "canDeleteTransactions": False,
    "canAddExpenses": True,
    "canViewReports": False,
}


def role_default(role: Column, key: str) -> Column:
    """Default of one permission for a role: owner and admin get all; anyone else the cashier set."""
    return F.when(role.isin("owner", "admin"), F.lit(True)).otherwise(F.lit(CASHIER_DEFAULTS[key]))


def role_default_key(role: Column, key: Column) -> Column:
    """Default for a permission named by a Column."""
    cashier_true = [k for k, v in CASHIER_DEFAULTS.items() if v]
    return F.when(role.isin("owner", "admin"), F.lit(True)).otherwise(key.isin(*cashier_true))


def role_defaults_map(role: Column) -> Column:
    """All nine defaults of ``role`` as a map<string,boolean>."""
    pairs = []
    for key in PERMISSION_KEYS:
        pairs += [F.lit(key), role_default(role, key)]
    return F.create_map(*pairs)


def shown(role: Column, stored: Column, key: str) -> Column:
    """Effective value as shown to the user: stored value when the key is present (null counts false)."""
    present = F.coalesce(F.map_contains_key(stored, F.lit(key)), F.lit(False))
    return F.when(present, F.coalesce(stored[key], F.lit(False))).otherwise(role_default(role, key))


def granted(role: Column, stored: Column, key: str) -> Column:
    """What a permission check admits: always true for an owner, else the shown value."""
    return (role == F.lit("owner")) | shown(role, stored, key)


def shown_map(role: Column, stored: Column) -> Column:
    """The nine shown values as a map<string,boolean>."""
    pairs = []
    for key in PERMISSION_KEYS:
        pairs += [F.lit(key), shown(role, stored, key)]
    return F.create_map(*pairs)
