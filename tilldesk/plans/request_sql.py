"""Reference SQL for the request-log and export jobs, for checking them on an independent engine."""

_ISO = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"

DEDUPED_REQUEST_LOG = """
SELECT DISTINCT ON (request_seq) request_seq, received_at, method, path, tenant_id, user_id, session_id, role, claims,
       body
FROM api_requests ORDER BY request_seq
"""

SALE_DOCUMENTS = f"""
SELECT id, json_object(
  'id', id,
  'items', CASE WHEN items IS NULL THEN '[]'::JSON WHEN json_valid(items) THEN items::JSON ELSE to_json(items) END,
  'total', coalesce(total, 0), 'tax', coalesce(tax, 0), 'discount', coalesce(discount, 0),
  'payment_method', payment_method, 'customer_name', customer_name, 'customer_phone', customer_phone,
  'cash_received', cash_received, 'change', change, 'cashier', cashier,
  'timestamp', {_ISO.format(c='timestamp')}, 'is_edited', is_edited, 'notes', notes,
  'sequence_number', sequence_number, 'table_number', table_number,
  'deleted_at', {_ISO.format(c='deleted_at')})::VARCHAR AS doc
FROM transactions
"""

EXPENSE_DOCUMENTS = f"""
SELECT id, json_object(
  'id', id, 'amount', coalesce(amount, 0), 'category', category, 'description', description,
  'date', {_ISO.format(c='date')}, 'created_at', {_ISO.format(c='created_at')},
  'deleted_at', {_ISO.format(c='deleted_at')})::VARCHAR AS doc
FROM expenses
"""

UPLOAD_SUMMARIES = """
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests
           WHERE method = 'POST' AND split_part(path, '?', 1) = '/v1/sync/upload' ORDER BY request_seq),
v AS (SELECT request_seq, tenant_id, body::JSON AS b FROM r
      WHERE tenant_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL AND role IS NOT NULL
        AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.crud') = 'ARRAY'),
e AS (SELECT v.request_seq, v.tenant_id, json_extract(v.b, '$.crud[' || i || ']') AS el
      FROM v, range(0, json_array_length(v.b, '$.crud')::BIGINT) t(i)),
bad AS (SELECT DISTINCT request_seq FROM e
        WHERE json_type(el) IS DISTINCT FROM 'OBJECT'
           OR json_type(el, '$.op') IS DISTINCT FROM 'VARCHAR'
           OR json_extract_string(el, '$.op') NOT IN ('PUT', 'PATCH', 'DELETE')
           OR json_type(el, '$.table') IS DISTINCT FROM 'VARCHAR'
           OR json_extract_string(el, '$.table') NOT IN ('categories', 'products', 'transactions', 'expenses',
                                                         'customers', 'discounts')
           OR json_type(el, '$.id') IS DISTINCT FROM 'VARCHAR'
           OR (json_type(el, '$.data') IS NOT NULL AND json_type(el, '$.data') <> 'OBJECT')),
k AS (SELECT request_seq, json_extract_string(el, '$.op') || ':' || json_extract_string(el, '$.table') AS kind,
             count(*) AS n FROM e GROUP BY ALL),
m AS (SELECT request_seq, map_from_entries(list(struct_pack(key := kind, value := n))) AS ops_by_kind
      FROM k GROUP BY request_seq)
SELECT v.request_seq, v.tenant_id, json_array_length(v.b, '$.crud')::BIGINT AS total_ops,
       coalesce(m.ops_by_kind, MAP {}::MAP(VARCHAR, BIGINT)) AS ops_by_kind
FROM v LEFT JOIN m USING (request_seq)
WHERE v.request_seq NOT IN (SELECT request_seq FROM bad)
"""

ROUTED_REQUESTS = """
WITH r AS (SELECT DISTINCT ON (request_seq) request_seq, method, path FROM api_requests ORDER BY request_seq),
p AS (SELECT request_seq, method, split_part(path, '?', 1) AS pp,
        CASE WHEN strpos(path, '?') > 0 THEN substr(path, strpos(path, '?') + 1) END AS q FROM r),
t AS (SELECT *, CASE
        WHEN regexp_full_match(pp, '/v1/users/[^/]+/revoke-sessions') THEN '/v1/users/:id/revoke-sessions'
        WHEN regexp_full_match(pp, '/v1/transactions/[^/]+') THEN '/v1/transactions/:id'
        WHEN regexp_full_match(pp, '/v1/products/[^/]+')
             AND split_part(pp, '/', 4) NOT IN ('upload-image', 'delete-image', 'count') THEN '/v1/products/:id'
        WHEN regexp_full_match(pp, '/v1/categories/[^/]+')
             AND split_part(pp, '/', 4) NOT IN ('upload-image', 'delete-image', 'count') THEN '/v1/categories/:id'
        WHEN regexp_full_match(pp, '/v1/users/[^/]+')
             AND split_part(pp, '/', 4) NOT IN ('upload-image', 'delete-image', 'count') THEN '/v1/users/:id'
        ELSE pp END AS route
      FROM p),
e AS (SELECT *, CASE WHEN route LIKE '%:id%' THEN url_decode(split_part(pp, '/', 4)) END AS target_id,
        list_transform(string_split(q, '&'), lambda x: struct_pack(
          key := url_decode(replace(split_part(x, '=', 1), '+', ' ')),
          value := CASE WHEN strpos(x, '=') > 0 THEN url_decode(replace(substr(x, strpos(x, '=') + 1), '+', ' '))
                        ELSE '' END)) AS pairs
      FROM t)
SELECT request_seq, method, route, target_id,
  CASE WHEN q IS NOT NULL THEN map_from_entries(list_filter(pairs, lambda x, i:
        list_position(list_transform(pairs, lambda y: y.key), x.key) = i)) END AS params
FROM e
"""

IMAGE_UPLOAD_DECISIONS = """
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests ORDER BY request_seq),
q AS (SELECT r.*, CASE WHEN json_valid(body) THEN body::JSON END AS b,
        EXISTS (SELECT 1 FROM device_sessions s WHERE s.id = r.session_id AND s.user_id = r.user_id
                AND s.tenant_id = r.tenant_id AND s.created_at <= r.received_at
                AND (s.revoked_at IS NULL OR s.revoked_at > r.received_at)) AS live
      FROM r WHERE method = 'POST' AND split_part(path, '?', 1) = '/v1/products/upload-image'),
f AS (SELECT q.*,
        CASE WHEN json_type(b, '$.size') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN json_extract(b, '$.size')::DOUBLE END AS size,
        lower(CASE WHEN json_type(b, '$.mimeType') = 'VARCHAR' THEN json_extract_string(b, '$.mimeType') END) AS m,
        CASE WHEN json_type(b, '$.fileName') = 'VARCHAR' THEN json_extract_string(b, '$.fileName') END AS fname
      FROM q),
g AS (SELECT f.*,
        CASE WHEN strpos(fname, '.') > 0 THEN lower(regexp_extract(fname, '\\.([^.]*)$', 1)) END AS suffix
      FROM f),
h AS (SELECT g.*,
        CASE WHEN m = 'image/png' THEN 'png' WHEN m = 'image/webp' THEN 'webp'
             WHEN m IN ('image/jpg', 'image/jpeg') THEN 'jpg'
             WHEN suffix IN ('png', 'webp', 'jpg') THEN suffix WHEN suffix = 'jpeg' THEN 'jpg' ELSE 'jpg' END AS ext,
        CASE WHEN tenant_id IS NULL OR user_id IS NULL OR session_id IS NULL OR role IS NULL OR NOT live
               THEN 'UNAUTHORIZED'
             WHEN role <> 'owner' AND NOT (CASE WHEN coalesce(map_contains(claims, 'canManageProducts'), false)
                                                THEN coalesce(map_extract_value(claims, 'canManageProducts'), false)
                                                ELSE true END) THEN 'FORBIDDEN'
             WHEN size IS NULL OR size <= 0 THEN 'EMPTY_FILE'
             WHEN size > 5242880 THEN 'FILE_TOO_LARGE'
             ELSE 'OK' END AS status
      FROM g)
SELECT request_seq, status,
  CASE WHEN status = 'OK' THEN ext END AS extension,
  CASE WHEN status <> 'OK' THEN NULL
       WHEN m IN ('image/png', 'image/webp', 'image/jpeg') THEN m WHEN m = 'image/jpg' THEN 'image/jpeg'
       WHEN ext = 'png' THEN 'image/png' WHEN ext = 'webp' THEN 'image/webp' ELSE 'image/jpeg' END AS content_type,
  CASE WHEN status = 'OK' THEN 'tenants/' || tenant_id || '/products/' END AS key_prefix
FROM h
"""

PRODUCT_IMAGE_KEYS = """
WITH p AS (SELECT id, tenant_id, image,
             regexp_extract(image, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) AS upath
           FROM products WHERE image IS NOT NULL),
k AS (SELECT *,
        CASE WHEN strpos(upath, '/v1/products/image/') > 0
             THEN trim(url_decode(substr(upath, strpos(upath, '/v1/products/image/') + 19))) END AS proxied,
        CASE WHEN starts_with(image, 'https://media.tokoku.example/')
             THEN trim(substr(image, length('https://media.tokoku.example/') + 1)) END AS public
      FROM p),
r AS (SELECT id, tenant_id,
        CASE WHEN proxied IS NOT NULL AND proxied <> '' THEN proxied
             WHEN public <> '' THEN public END AS image_key FROM k)
SELECT id, tenant_id, image_key,
       coalesce(starts_with(image_key, 'tenants/' || tenant_id || '/products/'), false) AS in_own_prefix
FROM r
"""

IMAGE_DELETE_DECISIONS = """
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests ORDER BY request_seq),
q AS (SELECT r.*, CASE WHEN json_valid(body) THEN body::JSON END AS b,
        EXISTS (SELECT 1 FROM device_sessions s WHERE s.id = r.session_id AND s.user_id = r.user_id
                AND s.tenant_id = r.tenant_id AND s.created_at <= r.received_at
                AND (s.revoked_at IS NULL OR s.revoked_at > r.received_at)) AS live
      FROM r WHERE method = 'POST' AND split_part(path, '?', 1) = '/v1/products/delete-image'),
f AS (SELECT q.*,
        CASE WHEN json_type(b, '$.key') = 'VARCHAR' THEN trim(json_extract_string(b, '$.key')) END AS given,
        CASE WHEN json_type(b, '$.imageUrl') = 'VARCHAR' THEN json_extract_string(b, '$.imageUrl') END AS url
      FROM q),
g AS (SELECT f.*, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) AS upath FROM f),
h AS (SELECT g.*,
        CASE WHEN strpos(upath, '/v1/products/image/') > 0
             THEN trim(url_decode(substr(upath, strpos(upath, '/v1/products/image/') + 19))) END AS proxied,
        CASE WHEN starts_with(url, 'https://media.tokoku.example/')
             THEN trim(substr(url, length('https://media.tokoku.example/') + 1)) END AS public
      FROM g),
k AS (SELECT h.*,
        CASE WHEN given IS NOT NULL AND given <> '' THEN given
             WHEN proxied IS NOT NULL AND proxied <> '' THEN proxied
             WHEN public <> '' THEN public END AS image_key
      FROM h)
SELECT request_seq, image_key,
  CASE WHEN tenant_id IS NULL OR user_id IS NULL OR session_id IS NULL OR role IS NULL OR NOT live THEN 'UNAUTHORIZED'
       WHEN role <> 'owner' AND NOT (CASE WHEN coalesce(map_contains(claims, 'canManageProducts'), false)
                                          THEN coalesce(map_extract_value(claims, 'canManageProducts'), false)
                                          ELSE true END) THEN 'FORBIDDEN'
       WHEN image_key IS NULL THEN 'INVALID'
       WHEN NOT starts_with(image_key, 'tenants/' || tenant_id || '/products/') THEN 'FOREIGN'
       ELSE 'DELETED' END AS status
FROM k
"""
