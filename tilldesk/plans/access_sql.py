"""Reference SQL for the access jobs, for checking them on an independent engine.

Statements read the tables as views named after them. Request bodies are
parsed only when they are valid JSON.
"""

_REQ = "r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests ORDER BY request_seq)"

_CASHIER_TRUE = "('canManageProducts', 'canManageCategories', 'canEditTransactions', 'canAddExpenses')"

_DEFAULT = "(({role}) IN ('owner', 'admin') OR ({key}) IN " + _CASHIER_TRUE + ")"

_SHOWN = (
    "CASE WHEN coalesce(map_contains({perms}, {key}), false) THEN coalesce(map_extract_value({perms}, {key}), false) "
    "ELSE " + _DEFAULT + " END"
)

_TRIM = "regexp_replace({c}, '^[\\s\\x{{000B}}\\x{{00A0}}\\x{{FEFF}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1680}}]+|[\\s\\x{{000B}}\\x{{00A0}}\\x{{FEFF}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1680}}]+$', '', 'g')"

# E-mail shape: no leading dot, no double dot, then local part, '@', dotted labels and a 2+ letter tail.
_EMAIL_OK = (
    "(NOT starts_with({c}, '.') AND NOT contains({c}, '..') AND "
    "regexp_full_match({c}, '([A-Z0-9_''+\\-\\.]*)[A-Z0-9_+-]@([A-Z0-9][A-Z0-9\\-]*\\.)+[A-Z]{{2,}}', 'i'))"
)

_LABELED = f"""
{_REQ},
x AS (SELECT r.*, split_part(path, '?', 1) AS p FROM r),
y AS (SELECT x.*,
        (p = '/v1/auth' OR starts_with(p, '/v1/auth/') OR p = '/v1/internal-admin'
         OR starts_with(p, '/v1/internal-admin/') OR p = '/health'
         OR (method = 'GET' AND starts_with(p, '/v1/products/image/'))) AS pub
      FROM x),
z AS (SELECT y.*,
        CASE WHEN pub THEN NULL
             WHEN p IN ('/v1/reports/transactions', '/v1/reports/transactions/count') THEN 'canViewReports'
             WHEN p = '/v1/reports/expenses' THEN 'canAddExpenses'
             WHEN method = 'DELETE' AND starts_with(p, '/v1/transactions/') THEN 'canDeleteTransactions'
             WHEN p = '/v1/products' OR starts_with(p, '/v1/products/') THEN 'canManageProducts'
             WHEN p = '/v1/categories' OR starts_with(p, '/v1/categories/') THEN 'canManageCategories'
             WHEN p = '/v1/users' OR starts_with(p, '/v1/users/') THEN 'canManageCashiers'
        END AS permission,
        EXISTS (SELECT 1 FROM device_sessions s WHERE s.id = y.session_id AND s.user_id = y.user_id
                AND s.tenant_id = y.tenant_id AND s.created_at <= y.received_at
                AND (s.revoked_at IS NULL OR s.revoked_at > y.received_at)) AS live
      FROM y),
lab AS (SELECT z.*,
  CASE WHEN pub THEN 'PUBLIC'
       WHEN tenant_id IS NULL OR user_id IS NULL OR session_id IS NULL OR role IS NULL OR NOT live THEN 'UNAUTHORIZED'
       WHEN permission IS NOT NULL AND role <> 'owner'
            AND NOT ({_SHOWN.format(perms='claims', key='permission', role='role')}) THEN 'FORBIDDEN'
       ELSE 'ALLOWED' END AS label
  FROM z)
"""

REQUEST_ACCESS_LABELS = f"""
WITH {_LABELED}
SELECT request_seq, label, permission FROM lab
"""

_KEYS = ("canManageCashiers", "canManageProducts", "canManageCategories", "canManageDiscounts",
         "canManageCustomers", "canEditTransactions", "canDeleteTransactions", "canAddExpenses", "canViewReports")
_KEY_VALUES = ", ".join(f"('{k}')" for k in _KEYS)

USER_PERMISSION_MATRIX = f"""
WITH k(permission) AS (VALUES {_KEY_VALUES})
SELECT u.id AS user_id, k.permission,
       {_SHOWN.format(perms='u.permissions', key='k.permission', role='u.role')} AS shown,
       u.role = 'owner' OR {_SHOWN.format(perms='u.permissions', key='k.permission', role='u.role')} AS granted
FROM users u, k
"""

PERMISSIONS_DIFFERING_FROM_ROLE = f"""
WITH k(permission) AS (VALUES {_KEY_VALUES}),
m AS (SELECT u.id AS user_id, u.tenant_id, u.role, k.permission,
             {_DEFAULT.format(role='u.role', key='k.permission')} AS default_value,
             {_SHOWN.format(perms='u.permissions', key='k.permission', role='u.role')} AS shown
      FROM users u, k)
SELECT * FROM m WHERE default_value <> shown
"""

CLAIMS_DISAGREEING_WITH_ACCOUNT = f"""
WITH {_REQ},
k(permission) AS (VALUES {_KEY_VALUES}),
j AS (SELECT r.request_seq, r.user_id, r.role AS trole, r.claims, u.role AS urole, u.permissions
      FROM r JOIN users u ON u.id = r.user_id WHERE r.user_id IS NOT NULL),
d AS (SELECT j.request_seq, list_sort(list(k.permission) FILTER (WHERE
          map_extract_value(j.claims, k.permission) IS DISTINCT FROM
          ({_SHOWN.format(perms='j.permissions', key='k.permission', role='j.urole')}))) AS keys
      FROM j, k GROUP BY j.request_seq)
SELECT j.request_seq, j.user_id, j.trole IS DISTINCT FROM j.urole AS role_differs, coalesce(d.keys, []) AS keys
FROM j JOIN d USING (request_seq)
WHERE j.trole IS DISTINCT FROM j.urole OR len(coalesce(d.keys, [])) > 0
"""

REFRESH_ATTEMPT_DECISIONS = f"""
WITH {_REQ},
q AS (SELECT request_seq, received_at,
        CASE WHEN json_valid(body) THEN json_type(body, '$.refreshToken') END AS ttype,
        CASE WHEN json_valid(body) THEN json_extract_string(body, '$.refreshToken') END AS token,
        CASE WHEN json_valid(body) THEN json_type(body, '$.deviceId') END AS dtype,
        CASE WHEN json_valid(body) THEN json_extract_string(body, '$.deviceId') END AS device
      FROM r WHERE method = 'POST' AND split_part(path, '?', 1) = '/v1/auth/refresh'),
v AS (SELECT *, NOT (coalesce(ttype = 'VARCHAR', false) AND length(token) >= 10)
                OR (dtype IS NOT NULL AND NOT (dtype = 'VARCHAR' AND length(device) > 0)) AS invalid,
             sha256(token) AS h
      FROM q),
s AS (SELECT refresh_token_hash AS h, arg_min(id, id) AS sid, arg_min(user_id, id) AS suser,
             arg_min(device_id, id) AS sdev, arg_min(last_seen_at, id) AS seen, arg_min(revoked_at, id) AS revoked
      FROM device_sessions GROUP BY refresh_token_hash)
SELECT v.request_seq,
  CASE WHEN v.invalid THEN 'INVALID'
       WHEN s.sid IS NULL THEN 'UNKNOWN_TOKEN'
       WHEN s.revoked IS NOT NULL THEN 'REVOKED'
       WHEN u.id IS NULL OR u.status IS DISTINCT FROM 'active' THEN 'USER_INACTIVE'
       WHEN v.device IS NOT NULL AND s.sdev IS NOT NULL AND v.device <> s.sdev THEN 'DEVICE_MISMATCH'
       WHEN v.received_at > s.seen + INTERVAL 30 DAY THEN 'EXPIRED'
       ELSE 'OK' END AS status,
  CASE WHEN NOT v.invalid THEN s.sid END AS session_id
FROM v LEFT JOIN s ON s.h = v.h LEFT JOIN users u ON u.id = s.suser
"""

RESET_TOKEN_ISSUES = f"""
WITH {_REQ},
q AS (SELECT request_seq, received_at,
        CASE WHEN json_valid(body) AND json_type(body, '$.email') = 'VARCHAR'
             THEN json_extract_string(body, '$.email') END AS raw
      FROM r WHERE method = 'POST' AND split_part(path, '?', 1) = '/v1/auth/request-password-reset'),
v AS (SELECT *, coalesce({_EMAIL_OK.format(c='raw')}, false) AS ok,
             lower({_TRIM.format(c='raw')}) AS e FROM q),
m AS (SELECT lower(email) AS e, count(*) AS n, arg_min(id, id) AS uid, arg_min(tenant_id, id) AS tid
      FROM users WHERE status = 'active' GROUP BY lower(email))
SELECT v.request_seq,
  CASE WHEN NOT v.ok THEN 'INVALID' WHEN m.n IS NULL THEN 'SKIPPED' WHEN m.n > 1 THEN 'AMBIGUOUS'
       ELSE 'ISSUED' END AS status,
  CASE WHEN v.ok AND m.n = 1 THEN m.uid END AS user_id,
  CASE WHEN v.ok AND m.n = 1 THEN m.tid END AS tenant_id,
  CASE WHEN v.ok AND m.n = 1 THEN v.received_at + INTERVAL 30 MINUTE END AS expires_at
FROM v LEFT JOIN m ON m.e = v.e AND v.ok
"""

SESSION_VALIDITY_AT_WINDOW_END = """
WITH a AS (SELECT TIMESTAMPTZ '2026-07-01 00:00:00+00' AS as_of),
x AS (SELECT s.id, s.user_id, s.tenant_id, s.last_seen_at + INTERVAL 30 DAY AS expires_at,
        CASE WHEN s.revoked_at IS NOT NULL AND s.revoked_at <= a.as_of THEN 'REVOKED'
             WHEN u.id IS NULL OR u.status IS DISTINCT FROM 'active' THEN 'USER_INACTIVE'
             WHEN a.as_of > s.last_seen_at + INTERVAL 30 DAY THEN 'EXPIRED' END AS reason
      FROM device_sessions s CROSS JOIN a LEFT JOIN users u ON u.id = s.user_id)
SELECT id, user_id, tenant_id, reason IS NULL AS valid, reason, expires_at FROM x
"""


LOGIN_ACCOUNT_MATCHES = f"""
WITH {_REQ},
q AS (SELECT request_seq,
        CASE WHEN json_valid(body) THEN json_type(body, '$.email') END = 'VARCHAR' AS is_str,
        CASE WHEN json_valid(body) THEN lower({_TRIM.format(c="json_extract_string(body, '$.email')")}) END AS e,
        CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.password'), 'NULL') <> 'NULL'
                                        OR coalesce(json_type(body, '$.pin'), 'NULL') <> 'NULL' END AS secret
      FROM r WHERE method = 'POST' AND split_part(path, '?', 1) = '/v1/auth/login'),
m AS (SELECT lower(email) AS e, count(*) AS n, arg_min(id, id) AS uid, arg_min(tenant_id, id) AS tid,
             arg_min(status, id) AS st FROM users GROUP BY lower(email))
SELECT q.request_seq,
  CASE WHEN NOT coalesce(q.is_str, false) THEN 'INVALID'
       WHEN m.n IS NULL THEN 'UNKNOWN' WHEN m.n > 1 THEN 'AMBIGUOUS'
       WHEN m.st IS DISTINCT FROM 'active' THEN 'DISABLED'
       WHEN NOT coalesce(q.secret, false) THEN 'NO_SECRET' ELSE 'CANDIDATE' END AS status,
  CASE WHEN coalesce(q.is_str, false) AND m.n = 1 THEN m.uid END AS user_id,
  CASE WHEN coalesce(q.is_str, false) AND m.n = 1 THEN m.tid END AS tenant_id
FROM q LEFT JOIN m ON m.e = q.e
"""


STAFF_LIST_NEWEST_FIRST = """
SELECT tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, id ASC)::INTEGER AS position,
       id, email, name, phone, role, status, permissions, created_at
FROM users
"""

LIST_REQUEST_ANSWERS = f"""
WITH {_LABELED},
l AS (SELECT request_seq, tenant_id, p AS route, label FROM lab
      WHERE method = 'GET' AND p IN ('/v1/products', '/v1/categories', '/v1/users'))
SELECT request_seq, route,
  CASE WHEN label IN ('UNAUTHORIZED', 'FORBIDDEN') THEN label ELSE 'OK' END AS status,
  CASE WHEN label IN ('UNAUTHORIZED', 'FORBIDDEN') THEN NULL
       WHEN route = '/v1/products' THEN (SELECT count(*) FROM products x WHERE x.tenant_id = l.tenant_id
                                         AND x.deleted_at IS NULL)
       WHEN route = '/v1/categories' THEN (SELECT count(*) FROM categories x WHERE x.tenant_id = l.tenant_id
                                           AND x.deleted_at IS NULL)
       ELSE (SELECT count(*) FROM users x WHERE x.tenant_id = l.tenant_id) END::BIGINT AS result_count
FROM l
"""

PROFILE_ANSWERS = f"""
WITH {_LABELED},
k(permission) AS (VALUES {_KEY_VALUES}),
m AS (SELECT u.id, map_from_entries(list(struct_pack(key := k.permission,
          value := {_SHOWN.format(perms='u.permissions', key='k.permission', role='u.role')}))) AS perms
      FROM users u, k GROUP BY u.id)
SELECT l.request_seq, CASE WHEN u.id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
       u.id AS user_id, u.email, u.name, u.phone, u.role, m.perms AS permissions
FROM lab l LEFT JOIN users u ON u.id = l.user_id AND u.tenant_id = l.tenant_id LEFT JOIN m ON m.id = u.id
WHERE l.method = 'GET' AND l.p = '/v1/me' AND l.label = 'ALLOWED'
"""
