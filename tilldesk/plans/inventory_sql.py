"""Reference SQL for the sale-void and restock jobs, for checking them on an independent engine."""

from tilldesk.plans.catalog_sql import SALE_LINES

_VOIDS = f"""
{SALE_LINES.strip()},
r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests ORDER BY request_seq),
q AS (SELECT r.*, substr(split_part(path, '?', 1), 18) AS rest FROM r
      WHERE method = 'DELETE' AND starts_with(split_part(path, '?', 1), '/v1/transactions/')
        AND length(split_part(path, '?', 1)) > 17),
d AS (SELECT q.*, CASE WHEN contains(rest, '%') THEN url_decode(replace(rest, '+', '%2B')) ELSE rest END AS tid,
        EXISTS (SELECT 1 FROM device_sessions s WHERE s.id = q.session_id AND s.user_id = q.user_id
                AND s.tenant_id = q.tenant_id AND (s.revoked_at IS NULL OR s.revoked_at > q.received_at)) AS live
      FROM q),
lab AS (SELECT d.*,
  CASE WHEN tenant_id IS NULL OR user_id IS NULL OR session_id IS NULL OR role IS NULL OR NOT live THEN 'UNAUTHORIZED'
       WHEN role <> 'owner' AND NOT (CASE WHEN coalesce(map_contains(claims, 'canDeleteTransactions'), false)
                                          THEN coalesce(map_extract_value(claims, 'canDeleteTransactions'), false)
                                          ELSE role = 'admin' END) THEN 'FORBIDDEN'
       ELSE 'ALLOWED' END AS label
  FROM d),
frac AS (SELECT DISTINCT transaction_id FROM lines WHERE quantity <> floor(quantity)),
el AS (SELECT lab.*, x.id IS NOT NULL AND lab.label = 'ALLOWED' AS eligible, f.transaction_id IS NOT NULL AS fractional
       FROM lab
       LEFT JOIN transactions x ON x.id = lab.tid AND x.tenant_id = lab.tenant_id AND x.deleted_at IS NULL
                               AND (lab.role = 'owner' OR x.created_by = lab.user_id)
       LEFT JOIN frac f ON f.transaction_id = x.id),
firsts AS (SELECT tid, min(request_seq) AS first_seq FROM el WHERE eligible AND NOT fractional GROUP BY tid),
decided AS (SELECT el.request_seq, el.tid AS transaction_id, el.received_at, el.user_id,
  CASE WHEN label <> 'ALLOWED' THEN label WHEN NOT eligible THEN 'NOT_FOUND' WHEN fractional THEN 'INVALID_QUANTITY'
       WHEN request_seq = firsts.first_seq THEN 'VOIDED' ELSE 'NOT_FOUND' END AS status
  FROM el LEFT JOIN firsts USING (tid))
"""

VOID_DECISIONS = f"""
WITH {_VOIDS}
SELECT request_seq, transaction_id, status FROM decided
"""

RESTOCKED_PRODUCTS = f"""
WITH {_VOIDS},
vl AS (SELECT l.product_id, l.tenant_id, l.quantity, l.line_no, d.request_seq, d.received_at, d.user_id
       FROM decided d JOIN lines l ON l.transaction_id = d.transaction_id WHERE d.status = 'VOIDED'),
agg AS (SELECT product_id, tenant_id, arg_min(quantity, (request_seq, line_no)) AS q1, sum(quantity) AS total,
               count(*) AS n, arg_max(received_at, (request_seq, line_no)) AS at,
               arg_max(user_id, (request_seq, line_no)) AS who
        FROM vl GROUP BY product_id, tenant_id)
SELECT p.id, p.tenant_id, p.name, p.price, p.wholesale_price, p.category_id,
  CASE WHEN a.n IS NULL THEN p.stock
       ELSE (greatest(0, p.stock + a.q1::BIGINT) + (a.total - a.q1)::BIGINT)::INTEGER END AS stock,
  p.min_stock, p.unit, p.unit_type, p.base_unit, p.unit_multiplier, p.image, p.barcode, p.description, p.variants,
  p.track_cost, p.cost, p.priority, p.is_deleted, p.created_at,
  CASE WHEN a.n IS NULL THEN p.updated_at ELSE a.at END AS updated_at, p.created_by,
  CASE WHEN a.n IS NULL THEN p.updated_by ELSE a.who END AS updated_by, p.deleted_at,
  p.updated_seq + coalesce(a.n, 0) AS updated_seq
FROM products p LEFT JOIN agg a ON a.product_id = p.id AND a.tenant_id = p.tenant_id AND p.deleted_at IS NULL
"""
