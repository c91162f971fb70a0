"""Reference SQL for the catalog, quality, recency, settings and sale-line jobs.

Statements read the tables as views named after them.
"""

from tilldesk.plans.access_sql import _EMAIL_OK, _TRIM

_ISO = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"


def _list(table: str) -> str:
    return f"""
SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY priority DESC, name ASC, id ASC)::INTEGER AS position,
       id, name, priority
FROM {table} WHERE deleted_at IS NULL
"""


LIVE_PRODUCTS_IN_DISPLAY_ORDER = _list("products")
LIVE_CATEGORIES_IN_DISPLAY_ORDER = _list("categories")

PRODUCT_DOCUMENTS = f"""
WITH d AS (SELECT id, tenant_id, category_id,
  json_merge_patch('{{}}', json_object(
    'id', id, 'name', name, 'price', price, 'wholesalePrice', wholesale_price, 'stock', stock,
    'minStock', min_stock, 'unit', unit, 'unitType', unit_type, 'baseUnit', base_unit,
    'unitMultiplier', unit_multiplier, 'image', image, 'barcode', barcode, 'description', description,
    'variants', CASE WHEN variants IS NULL THEN NULL WHEN json_valid(variants) THEN variants::JSON
                     ELSE to_json(variants) END,
    'trackCost', track_cost, 'cost', cost, 'priority', priority,
    'createdAt', {_ISO.format(c='created_at')}, 'updatedAt', {_ISO.format(c='updated_at')}))::VARCHAR AS body
  FROM products WHERE deleted_at IS NULL)
SELECT id, tenant_id,
       '{{"categoryId":' || coalesce(to_json(category_id)::VARCHAR, 'null') || ',' || substr(body, 2) AS doc
FROM d
"""

CATEGORY_DOCUMENTS = f"""
SELECT id, tenant_id,
  json_object('id', id, 'name', name, 'isVisible', is_visible, 'icon', icon, 'priority', priority,
              'createdAt', {_ISO.format(c='created_at')}, 'updatedAt', {_ISO.format(c='updated_at')})::VARCHAR AS doc
FROM categories WHERE deleted_at IS NULL
"""

_ALIAS = """CASE {k}
  WHEN 'kg' THEN 'kg' WHEN 'kilo' THEN 'kg' WHEN 'kilogram' THEN 'kg'
  WHEN 'g' THEN 'g' WHEN 'gram' THEN 'g'
  WHEN 'l' THEN 'l' WHEN 'liter' THEN 'l' WHEN 'litre' THEN 'l'
  WHEN 'ml' THEN 'ml'
  WHEN 'pcs' THEN 'pcs' WHEN 'pc' THEN 'pcs' WHEN 'piece' THEN 'pcs' WHEN 'buah' THEN 'pcs' END"""

STORED_UNIT_BACKFILL = f"""
WITH k AS (SELECT *, {_ALIAS.format(k="lower(trim(coalesce(unit, '')))")} AS canon,
                  coalesce(unit_type = 'piece' AND base_unit = 'pcs' AND unit_multiplier = 1, false) AS at_default
           FROM products),
n AS (SELECT id, unit, unit_type, base_unit, unit_multiplier,
        CASE WHEN canon IN ('kg', 'g', 'l', 'ml') AND at_default THEN true
             WHEN canon = 'pcs' AND NOT at_default THEN true ELSE false END AS hit, canon
      FROM k)
SELECT id,
  CASE WHEN hit THEN canon ELSE unit END AS unit,
  CASE WHEN hit THEN (CASE canon WHEN 'kg' THEN 'weight' WHEN 'g' THEN 'weight' WHEN 'l' THEN 'volume'
                                 WHEN 'ml' THEN 'volume' ELSE 'piece' END) ELSE unit_type END AS unit_type,
  CASE WHEN hit THEN (CASE canon WHEN 'kg' THEN 'g' WHEN 'g' THEN 'g' WHEN 'l' THEN 'ml' WHEN 'ml' THEN 'ml'
                                 ELSE 'pcs' END) ELSE base_unit END AS base_unit,
  CASE WHEN hit THEN (CASE canon WHEN 'kg' THEN 1000 WHEN 'l' THEN 1000 ELSE 1 END)
       ELSE unit_multiplier END::INTEGER AS unit_multiplier,
  hit AND (unit IS DISTINCT FROM canon
           OR unit_type IS DISTINCT FROM (CASE canon WHEN 'kg' THEN 'weight' WHEN 'g' THEN 'weight'
                                          WHEN 'l' THEN 'volume' WHEN 'ml' THEN 'volume' ELSE 'piece' END)
           OR base_unit IS DISTINCT FROM (CASE canon WHEN 'kg' THEN 'g' WHEN 'g' THEN 'g' WHEN 'l' THEN 'ml'
                                          WHEN 'ml' THEN 'ml' ELSE 'pcs' END)
           OR unit_multiplier IS DISTINCT FROM (CASE canon WHEN 'kg' THEN 1000 WHEN 'l' THEN 1000 ELSE 1 END))
    AS changed
FROM n
"""

UNIQUE_KEY_VIOLATIONS = """
WITH k AS (
  SELECT 'users_tenant_email' AS key_name, 'users' AS table_name, id, tenant_id || '|' || email AS key_value FROM users
  UNION ALL SELECT 'users_email_global', 'users', id, lower(email) FROM users
  UNION ALL SELECT 'sessions_token', 'device_sessions', id, refresh_token_hash FROM device_sessions
  UNION ALL SELECT 'reset_token', 'password_reset_tokens', id, token_hash FROM password_reset_tokens
  UNION ALL SELECT 'categories_name', 'categories', id, tenant_id || '|' || name FROM categories
            WHERE deleted_at IS NULL
  UNION ALL SELECT 'products_barcode', 'products', id, tenant_id || '|' || barcode FROM products
            WHERE deleted_at IS NULL AND barcode IS NOT NULL
  UNION ALL SELECT 'customers_phone', 'customers', id, tenant_id || '|' || phone FROM customers
  UNION ALL SELECT 'discounts_name', 'discounts', id, tenant_id || '|' || lower(name) FROM discounts
            WHERE deleted_at IS NULL
  UNION ALL SELECT 'business_settings_tenant', 'business_settings', id, tenant_id FROM business_settings
            WHERE deleted_at IS NULL)
SELECT key_name, table_name, id, key_value FROM k
WHERE key_value IS NOT NULL
  AND (key_name, key_value) IN (SELECT key_name, key_value FROM k GROUP BY ALL HAVING count(*) > 1)
"""

_REF_TABLES = ("users", "device_sessions", "password_reset_tokens", "categories", "products", "customers",
               "discounts", "business_settings", "expenses", "transactions")

BROKEN_REFERENCES = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, id, 'tenant_id' AS column_name, tenant_id AS value FROM {t} "
     f"WHERE tenant_id IS NOT NULL AND tenant_id NOT IN (SELECT id FROM tenants)" for t in _REF_TABLES]
    + [f"SELECT '{t}', id, 'user_id', user_id FROM {t} WHERE user_id IS NOT NULL "
       f"AND user_id NOT IN (SELECT id FROM users)" for t in ("device_sessions", "password_reset_tokens")]
    + ["SELECT 'products', id, 'category_id', category_id FROM products WHERE category_id IS NOT NULL "
       "AND category_id NOT IN (SELECT id FROM categories)"]
)

_NINE = ("'canManageCashiers', 'canManageProducts', 'canManageCategories', 'canManageDiscounts', "
         "'canManageCustomers', 'canEditTransactions', 'canDeleteTransactions', 'canAddExpenses', 'canViewReports'")

USER_RULE_FAILURES = f"""
WITH f AS (SELECT id, tenant_id, list_filter([
    CASE WHEN NOT coalesce({_EMAIL_OK.format(c='email')}, false) THEN 'email_invalid' END,
    CASE WHEN coalesce({_TRIM.format(c='name')} = '', true) THEN 'name_empty' END,
    CASE WHEN phone IS NOT NULL AND {_TRIM.format(c='phone')} = '' THEN 'phone_empty' END,
    CASE WHEN role IS NULL OR role NOT IN ('owner', 'admin', 'cashier') THEN 'role_invalid' END,
    CASE WHEN status IS NULL OR status NOT IN ('active', 'disabled') THEN 'status_invalid' END,
    CASE WHEN len(list_filter(map_keys(permissions), lambda x: x NOT IN ({_NINE}))) > 0 THEN 'permission_key_unknown' END,
    CASE WHEN (role = 'cashier' AND pin_hash IS NULL)
           OR (role = 'admin' AND pin_hash IS NULL AND password_hash IS NULL) THEN 'secret_missing' END
  ], lambda x: x IS NOT NULL) AS failed FROM users)
SELECT id, tenant_id, failed FROM f WHERE len(failed) > 0
"""

SETTINGS_RULE_FAILURES = f"""
WITH f AS (SELECT id, tenant_id, list_filter([
    CASE WHEN business_name = '' THEN 'name_empty' END,
    CASE WHEN business_address = '' THEN 'address_empty' END,
    CASE WHEN business_phone = '' THEN 'phone_empty' END,
    CASE WHEN business_email <> '' AND NOT coalesce({_EMAIL_OK.format(c='business_email')}, false)
         THEN 'email_invalid' END,
    CASE WHEN NOT coalesce(regexp_full_match(operational_open_time, '\\d{{2}}:\\d{{2}}'), false)
         THEN 'open_time_invalid' END,
    CASE WHEN NOT coalesce(regexp_full_match(operational_close_time, '\\d{{2}}:\\d{{2}}'), false)
         THEN 'close_time_invalid' END
  ], lambda x: x IS NOT NULL) AS failed FROM business_settings)
SELECT id, tenant_id, failed FROM f WHERE len(failed) > 0
"""

_AS_OF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

SALE_RECENT_FLAGS = f"""
SELECT id, coalesce(timestamp >= {_AS_OF} - INTERVAL 7 DAY, false) AS sync_recent_mobile,
       sync_recent_mobile IS DISTINCT FROM coalesce(timestamp >= {_AS_OF} - INTERVAL 7 DAY, false) AS flipped
FROM transactions
"""

EXPENSE_RECENT_FLAGS = f"""
WITH e AS (SELECT id, sync_recent_mobile AS old,
                  coalesce(deleted_at IS NULL AND date >= {_AS_OF} - INTERVAL 7 DAY, false) AS new FROM expenses)
SELECT id, new AS sync_recent_mobile, old IS DISTINCT FROM new AS flipped FROM e
"""

RECENT_ROWS = f"""
SELECT 'sale' AS kind, id, tenant_id, timestamp AS event_time, deleted_at FROM transactions
WHERE timestamp >= {_AS_OF} - INTERVAL 7 DAY
UNION ALL
SELECT 'expense', id, tenant_id, date, deleted_at FROM expenses
WHERE deleted_at IS NULL AND date >= {_AS_OF} - INTERVAL 7 DAY
"""

EFFECTIVE_BUSINESS_SETTINGS = """
WITH s AS (SELECT tenant_id, arg_max(struct_pack(business_name, business_address, business_phone, business_email,
                    business_city, operational_open_time, operational_close_time, tax_rate, currency, logo),
                  struct_pack(updated_at, id)) AS r
           FROM business_settings WHERE deleted_at IS NULL GROUP BY tenant_id)
SELECT t.id AS tenant_id, s.r IS NOT NULL AS has_row,
  coalesce(s.r.business_name, '') AS business_name, coalesce(s.r.business_address, '') AS business_address,
  coalesce(s.r.business_phone, '') AS business_phone, coalesce(s.r.business_email, '') AS business_email,
  coalesce(s.r.business_city, '') AS business_city,
  coalesce(s.r.operational_open_time, '00:00') AS operational_open_time,
  coalesce(s.r.operational_close_time, '23:59') AS operational_close_time,
  coalesce(s.r.tax_rate, 0)::INTEGER AS tax_rate, coalesce(s.r.currency, 'IDR') AS currency, s.r.logo AS logo
FROM tenants t LEFT JOIN s ON s.tenant_id = t.id
"""

SALE_LINES = f"""
p AS (SELECT id, tenant_id, items,
        CASE WHEN NOT json_valid(items) THEN NULL
             WHEN json_type(items) = 'VARCHAR' AND json_valid(json_extract_string(items, '$'))
               THEN json_extract_string(items, '$')::JSON
             WHEN json_type(items) = 'VARCHAR' THEN NULL
             ELSE items::JSON END AS v
      FROM transactions),
a AS (SELECT * FROM p WHERE json_type(v) = 'ARRAY'),
e AS (SELECT a.id AS transaction_id, a.tenant_id, i AS line_no, json_extract(a.v, '$[' || i || ']') AS el
      FROM a, range(0, json_array_length(a.v)::BIGINT) t(i)),
o AS (SELECT *, json_extract(el, '$.product.id') AS pid,
        CASE WHEN coalesce(json_type(el, '$.quantityBase'), 'NULL') <> 'NULL' THEN json_extract(el, '$.quantityBase')
             ELSE json_extract(el, '$.quantity') END AS q
      FROM e WHERE json_type(el) = 'OBJECT'),
n AS (SELECT transaction_id, tenant_id, line_no::INTEGER AS line_no,
        {_TRIM.format(c="CASE WHEN json_type(pid) = 'VARCHAR' THEN json_extract_string(pid, '$') WHEN json_type(pid) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN pid::VARCHAR END")} AS product_id,
        CASE WHEN json_type(q) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN q::DOUBLE
             WHEN json_type(q) = 'BOOLEAN' THEN CASE WHEN q::BOOLEAN THEN 1.0 ELSE 0.0 END
             WHEN json_type(q) = 'VARCHAR' THEN
               CASE WHEN {_TRIM.format(c="json_extract_string(q, '$')")} = '' THEN 0.0
                    WHEN regexp_full_match({_TRIM.format(c="json_extract_string(q, '$')")},
                                           '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                      THEN TRY_CAST({_TRIM.format(c="json_extract_string(q, '$')")} AS DOUBLE) END
        END AS quantity
      FROM o),
lines AS (SELECT * FROM n WHERE product_id IS NOT NULL AND product_id <> '' AND quantity IS NOT NULL
          AND isfinite(quantity) AND quantity > 0)
"""

USABLE_SALE_LINES = f"""
WITH {SALE_LINES}
SELECT transaction_id, tenant_id, line_no, product_id, quantity FROM lines
"""

FOREIGN_SALE_LINES = f"""
WITH {SALE_LINES}
SELECT l.transaction_id, l.line_no, l.product_id,
       CASE WHEN pr.id IS NOT NULL THEN 'OTHER_TENANT' ELSE 'UNKNOWN' END AS kind, pr.tenant_id AS other_tenant_id
FROM lines l LEFT JOIN products pr ON pr.id = l.product_id
WHERE pr.id IS NULL OR pr.tenant_id <> l.tenant_id
"""

SALE_ITEM_AUDIT = f"""
WITH {SALE_LINES},
f AS (SELECT l.transaction_id, count(*) AS n FROM lines l LEFT JOIN products pr ON pr.id = l.product_id
      WHERE pr.id IS NULL OR pr.tenant_id <> l.tenant_id GROUP BY 1),
u AS (SELECT transaction_id, count(*) AS n, bool_or(quantity <> floor(quantity)) AS frac FROM lines GROUP BY 1)
SELECT p.id, p.tenant_id,
  CASE WHEN NOT json_valid(p.items) THEN 'INVALID'
       WHEN json_type(p.items) = 'ARRAY' THEN 'ARRAY'
       WHEN json_type(p.items) = 'VARCHAR' AND json_type(p.v) = 'ARRAY' THEN 'STRING_ARRAY'
       ELSE 'OTHER' END AS shape,
  CASE WHEN json_type(p.v) = 'ARRAY' THEN json_array_length(p.v) ELSE 0 END::INTEGER AS line_count,
  coalesce(u.n, 0)::INTEGER AS usable_count, coalesce(u.frac, false) AS has_fraction,
  coalesce(f.n, 0)::INTEGER AS foreign_count
FROM p LEFT JOIN u ON u.transaction_id = p.id LEFT JOIN f ON f.transaction_id = p.id
"""


def _truthy(key: str) -> str:
    t = f"json_type(b, '$.{key}')"
    return (f"(CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN false "
            f"WHEN {t} = 'VARCHAR' THEN length(json_extract_string(b, '$.{key}')) > 0 "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(b, '$.{key}')::DOUBLE <> 0 "
            f"WHEN {t} = 'BOOLEAN' THEN json_extract(b, '$.{key}')::BOOLEAN ELSE true END)")


REQUESTED_UNITS = f"""
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests ORDER BY request_seq),
q AS (SELECT request_seq, method, split_part(path, '?', 1) AS p, CASE WHEN json_valid(body) THEN body::JSON END AS b
      FROM r WHERE method IN ('POST', 'PATCH')),
s AS (SELECT * FROM q
      WHERE (method = 'POST' AND p = '/v1/products')
         OR (method = 'PATCH' AND regexp_full_match(p, '/v1/products/[^/]+')
             AND split_part(p, '/', 4) NOT IN ('upload-image', 'delete-image', 'count')
             AND (json_type(b, '$.unit') IS NOT NULL OR json_type(b, '$.unitType') IS NOT NULL
                  OR json_type(b, '$.baseUnit') IS NOT NULL OR json_type(b, '$.unitMultiplier') IS NOT NULL))),
u AS (SELECT *, {_TRIM.format(c="CASE WHEN json_type(b, '$.unit') = 'VARCHAR' THEN json_extract_string(b, '$.unit') END")} AS u,
        {_truthy('unitType')} AND {_truthy('baseUnit')} AND {_truthy('unitMultiplier')} AS explicit
      FROM s),
c AS (SELECT *, {_ALIAS.format(k='lower(u)')} AS canon FROM u)
SELECT request_seq,
  CASE WHEN explicit THEN u WHEN canon IS NOT NULL THEN canon ELSE u END AS unit,
  CASE WHEN explicit THEN json_extract_string(b, '$.unitType')
       WHEN canon IN ('kg', 'g') THEN 'weight' WHEN canon IN ('l', 'ml') THEN 'volume' ELSE 'piece' END AS unit_type,
  CASE WHEN explicit THEN json_extract_string(b, '$.baseUnit')
       WHEN canon IN ('kg', 'g') THEN 'g' WHEN canon IN ('l', 'ml') THEN 'ml' ELSE 'pcs' END AS base_unit,
  CASE WHEN explicit THEN TRY_CAST(json_extract_string(b, '$.unitMultiplier') AS INTEGER)
       WHEN canon IN ('kg', 'l') THEN 1000 ELSE 1 END::INTEGER AS unit_multiplier
FROM c
"""


def _ty(key: str) -> str:
    return f"(CASE WHEN obj THEN json_type(b, '$.{key}') END)"


def _num(key: str) -> str:
    return f"({_ty(key)} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'))"


def _int(key: str) -> str:
    return (f"({_num(key)} AND json_extract(b, '$.{key}')::DOUBLE = floor(json_extract(b, '$.{key}')::DOUBLE))")


def _rule(name: str, cond: str) -> str:
    return f"CASE WHEN coalesce({cond}, false) THEN '{name}' END"


_PRODUCT_RULES = [
    _rule("name_empty", f"CASE WHEN {_ty('name')} IS NOT NULL THEN NOT ({_ty('name')} = 'VARCHAR' AND "
                        f"length(json_extract_string(b, '$.name')) > 0) ELSE method = 'POST' END"),
    _rule("price_invalid", f"{_ty('price')} IS NOT NULL AND NOT coalesce({_num('price')} AND "
                           f"json_extract(b, '$.price')::DOUBLE >= 0, false)"),
    _rule("wholesale_price_invalid", f"{_ty('wholesalePrice')} IS NOT NULL AND NOT coalesce({_num('wholesalePrice')} "
                                     f"AND json_extract(b, '$.wholesalePrice')::DOUBLE >= 0, false)"),
    _rule("cost_invalid", f"{_ty('cost')} IS NOT NULL AND {_ty('cost')} <> 'NULL' AND NOT coalesce({_num('cost')} "
                          f"AND json_extract(b, '$.cost')::DOUBLE >= 0, false)"),
    _rule("stock_invalid", f"{_ty('stock')} IS NOT NULL AND NOT coalesce({_int('stock')}, false)"),
    _rule("min_stock_invalid", f"{_ty('minStock')} IS NOT NULL AND {_ty('minStock')} <> 'NULL' "
                               f"AND NOT coalesce({_int('minStock')}, false)"),
    _rule("priority_invalid", f"{_ty('priority')} IS NOT NULL AND NOT coalesce({_int('priority')}, false)"),
    _rule("multiplier_invalid", f"{_ty('unitMultiplier')} IS NOT NULL AND NOT coalesce({_int('unitMultiplier')} "
                                f"AND json_extract(b, '$.unitMultiplier')::DOUBLE > 0, false)"),
    _rule("category_invalid", f"{_ty('categoryId')} IS NOT NULL AND {_ty('categoryId')} <> 'NULL' AND NOT coalesce("
                              f"{_ty('categoryId')} = 'VARCHAR' AND regexp_full_match(json_extract_string(b, "
                              "'$.categoryId'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-"
                              "[0-9a-fA-F]{12}'), false)"),
    _rule("unit_type_invalid", f"{_ty('unitType')} IS NOT NULL AND NOT coalesce({_ty('unitType')} = 'VARCHAR' AND "
                               "json_extract_string(b, '$.unitType') IN ('piece', 'weight', 'volume'), false)"),
    _rule("text_empty", " OR ".join(f"({_ty(k)} = 'VARCHAR' AND json_extract_string(b, '$.{k}') = '')"
                                    for k in ("unit", "baseUnit", "image", "barcode", "description"))),
    _rule("track_cost_invalid", f"{_ty('trackCost')} IS NOT NULL AND {_ty('trackCost')} <> 'BOOLEAN'"),
    _rule("body_not_object", "NOT obj"),
]

_CATEGORY_RULES = [
    _PRODUCT_RULES[0],
    _rule("icon_empty", f"({_ty('icon')} = 'VARCHAR' AND json_extract_string(b, '$.icon') = '') "
                        f"OR (method = 'POST' AND {_ty('icon')} = 'NULL')"),
    _rule("priority_invalid", f"{_ty('priority')} IS NOT NULL AND NOT coalesce({_int('priority')}, false)"),
    _rule("visible_invalid", f"{_ty('isVisible')} IS NOT NULL AND {_ty('isVisible')} <> 'BOOLEAN'"),
    _rule("body_not_object", "NOT obj"),
]

CATALOG_REQUEST_FAILURES = f"""
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests ORDER BY request_seq),
q AS (SELECT request_seq, method, split_part(path, '?', 1) AS p, CASE WHEN json_valid(body) THEN body::JSON END AS b
      FROM r WHERE method IN ('POST', 'PATCH')),
s AS (SELECT *, coalesce(json_type(b) = 'OBJECT', false) AS obj, starts_with(p, '/v1/products') AS product FROM q
      WHERE (method = 'POST' AND p IN ('/v1/products', '/v1/categories'))
         OR (method = 'PATCH' AND (regexp_full_match(p, '/v1/(products|categories)/[^/]+')
             AND split_part(p, '/', 4) NOT IN ('upload-image', 'delete-image', 'count')))),
f AS (SELECT request_seq, CASE WHEN product THEN list_filter([{", ".join(_PRODUCT_RULES)}], lambda x: x IS NOT NULL)
                               ELSE list_filter([{", ".join(_CATEGORY_RULES)}], lambda x: x IS NOT NULL) END AS failed
      FROM s)
SELECT request_seq, failed FROM f WHERE len(failed) > 0
"""
