"""Reference SQL (DuckDB) of analysis jobs."""

from tilldesk.plans.catalog_sql import SALE_LINES

PRODUCT_PAIRS_IN_SALES = f"""
WITH {SALE_LINES},
held AS (SELECT DISTINCT l.tenant_id, l.transaction_id, l.product_id
         FROM lines l
         JOIN transactions t ON t.id = l.transaction_id AND t.deleted_at IS NULL
         JOIN products p ON p.id = l.product_id AND p.tenant_id = l.tenant_id AND p.deleted_at IS NULL),
single AS (SELECT tenant_id, product_id, count(*) AS n FROM held GROUP BY ALL),
shop AS (SELECT tenant_id, count(DISTINCT transaction_id) AS n FROM held GROUP BY ALL),
pair AS (SELECT a.tenant_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
         FROM held a JOIN held b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.tenant_id, p.product_a, p.product_b, p.n AS sales_together, a.n AS sales_a, b.n AS sales_b, s.n AS shop_sales,
       p.n::DOUBLE * s.n / (a.n::DOUBLE * b.n) AS lift
FROM pair p JOIN single a ON a.product_id = p.product_a JOIN single b ON b.product_id = p.product_b JOIN shop s ON s.tenant_id = p.tenant_id
"""

SHOPS_ACTIVE_AFTER_FIRST_SALE = """
WITH active AS (SELECT DISTINCT tenant_id, date_trunc('month', timestamp)::DATE AS month FROM transactions
                WHERE deleted_at IS NULL AND tenant_id IN (SELECT id FROM tenants)),
first AS (SELECT tenant_id, min(month) AS cohort FROM active GROUP BY ALL),
size AS (SELECT cohort, count(*) AS shops FROM first GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS month_no, shops, count(*) AS active_shops, count(*) / shops AS retention
FROM active JOIN first USING (tenant_id) JOIN size USING (cohort) GROUP BY cohort, month, shops
"""
