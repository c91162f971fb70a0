"""Reference SQL for the report jobs, for checking them on an independent engine.

Each statement reads the tables as views named after them and derives the
same default parameters as ``tilldesk.plans.params``: the shop with the most
sales (ties: smallest id), its owner with the smallest id, and the window
2025-01-01 .. 2026-07-01 UTC, both ends inclusive.
"""

_CALLER = """
t AS (SELECT tenant_id FROM transactions GROUP BY tenant_id ORDER BY count(*) DESC, tenant_id LIMIT 1),
c AS (SELECT u.id, u.role, u.tenant_id FROM users u JOIN t USING (tenant_id)
      ORDER BY (u.role <> 'owner'), u.id LIMIT 1),
s AS (SELECT x.* FROM transactions x JOIN c ON x.tenant_id = c.tenant_id
      WHERE (c.role = 'owner' OR x.created_by = c.id)
        AND x.timestamp BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND x.deleted_at IS NULL)
"""

_ISO = "strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"

BUSIEST_OWNER_SALES_FIRST_PAGE = f"""
WITH {_CALLER},
p AS (SELECT row_number() OVER (ORDER BY timestamp DESC, id DESC) AS position, * FROM s QUALIFY position <= 200),
k AS (SELECT CASE WHEN count(*) = 200 THEN max_by({_ISO.format(col='timestamp')} || '|' || id, position) END AS nc FROM p)
SELECT position::INTEGER AS position, id, items, total, tax, discount, payment_method, customer_name, customer_phone,
       cash_received, change, cashier, timestamp, is_edited, notes, sequence_number, table_number, deleted_at,
       k.nc AS next_cursor
FROM p, k
"""

BUSIEST_OWNER_SALES_COUNT = f"""
WITH {_CALLER}
SELECT count(*)::BIGINT AS sales_count FROM s
"""

BUSIEST_OWNER_SALES_ALL_PAGES = f"""
WITH {_CALLER},
r AS (SELECT id, timestamp, row_number() OVER (ORDER BY timestamp DESC, id DESC) AS position FROM s),
g AS (SELECT *, ceil(position / 200.0)::INTEGER AS page FROM r),
cur AS (SELECT page, {_ISO.format(col='timestamp')} || '|' || id AS next_cursor FROM g WHERE position % 200 = 0)
SELECT g.id, g.position::BIGINT AS position, g.page, cur.next_cursor FROM g LEFT JOIN cur USING (page)
"""

_EXPENSE_TENANT = """
t AS (SELECT tenant_id FROM expenses GROUP BY tenant_id ORDER BY count(*) DESC, tenant_id LIMIT 1),
s AS (SELECT e.* FROM expenses e JOIN t USING (tenant_id)
      WHERE e.date BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND e.deleted_at IS NULL)
"""

BUSIEST_TENANT_EXPENSES_FIRST_PAGE = f"""
WITH {_EXPENSE_TENANT},
p AS (SELECT row_number() OVER (ORDER BY date DESC, id DESC) AS position, * FROM s QUALIFY position <= 200),
k AS (SELECT CASE WHEN count(*) = 200 THEN max_by({_ISO.format(col='date')} || '|' || id, position) END AS nc FROM p)
SELECT position::INTEGER AS position, id, amount, category, description, date, created_at, deleted_at,
       k.nc AS next_cursor
FROM p, k
"""

BUSIEST_TENANT_EXPENSES_ALL_PAGES = f"""
WITH {_EXPENSE_TENANT},
r AS (SELECT id, date, row_number() OVER (ORDER BY date DESC, id DESC) AS position FROM s),
g AS (SELECT *, ceil(position / 200.0)::INTEGER AS page FROM r),
cur AS (SELECT page, {_ISO.format(col='date')} || '|' || id AS next_cursor FROM g WHERE position % 200 = 0)
SELECT g.id, g.position::BIGINT AS position, g.page, cur.next_cursor FROM g LEFT JOIN cur USING (page)
"""

SALES_COUNT_PER_USER = """
WITH s AS (SELECT tenant_id, created_by FROM transactions
           WHERE timestamp BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
             AND deleted_at IS NULL)
SELECT u.id AS user_id, u.tenant_id, u.role,
       (SELECT count(*) FROM s WHERE s.tenant_id = u.tenant_id
          AND (u.role = 'owner' OR s.created_by = u.id))::BIGINT AS sales_count
FROM users u
"""

VISIBLE_SALE_PAIRS = """
SELECT u.id AS user_id, x.id AS transaction_id
FROM users u JOIN transactions x ON x.tenant_id = u.tenant_id
WHERE u.role = 'owner' OR x.created_by = u.id
"""
