"""Reference SQL for account jobs, for checking them on an independent engine."""

from tilldesk.plans.access_sql import _TRIM

_REQ = "r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests ORDER BY request_seq)"

_LIVE = """EXISTS (SELECT 1 FROM device_sessions s WHERE s.id = {t}.session_id AND s.user_id = {t}.user_id
                AND s.tenant_id = {t}.tenant_id AND s.created_at <= {t}.received_at
                AND (s.revoked_at IS NULL OR s.revoked_at > {t}.received_at))"""

_CALLER = "{t}.tenant_id IS NOT NULL AND {t}.user_id IS NOT NULL AND {t}.session_id IS NOT NULL AND {t}.role IS NOT NULL"

_MANAGES_STAFF = ("({t}.role = 'owner' OR CASE WHEN coalesce(map_contains({t}.claims, 'canManageCashiers'), false) "
                  "THEN coalesce(map_extract_value({t}.claims, 'canManageCashiers'), false) "
                  "ELSE {t}.role = 'admin' END)")

SESSIONS_AFTER_REVOCATIONS = f"""
WITH {_REQ},
p AS (SELECT r.*, split_part(path, '?', 1) AS route,
        CASE WHEN json_valid(body) THEN body::JSON END AS b FROM r WHERE method = 'POST'),
logout AS (SELECT p.request_seq, p.received_at, s.id AS sid FROM p
           JOIN device_sessions s ON s.refresh_token_hash = sha256(json_extract_string(p.b, '$.refreshToken'))
           WHERE p.route = '/v1/auth/logout' AND json_type(p.b, '$.refreshToken') = 'VARCHAR'),
staff AS (SELECT p.request_seq, p.received_at, s.id AS sid FROM p
          JOIN device_sessions s ON s.tenant_id = p.tenant_id
            AND s.user_id = regexp_extract(p.route, '^/v1/users/([^/]+)/revoke-sessions$', 1)
          WHERE regexp_matches(p.route, '^/v1/users/[^/]+/revoke-sessions$')
            AND {_CALLER.format(t='p')} AND {_LIVE.format(t='p')} AND {_MANAGES_STAFF.format(t='p')}),
change AS (SELECT p.request_seq, p.received_at, s.id AS sid FROM p
           JOIN device_sessions s ON s.tenant_id = p.tenant_id AND s.user_id = p.user_id
           WHERE p.route = '/v1/me/change-password' AND {_CALLER.format(t='p')} AND {_LIVE.format(t='p')}),
one AS (SELECT lower(email) AS e, min(id) AS uid FROM users GROUP BY lower(email) HAVING count(*) = 1),
forced AS (SELECT p.request_seq, p.received_at, s.id AS sid FROM p
           JOIN one ON one.e = lower({_TRIM.format(c="json_extract_string(p.b, '$.email')")})
           JOIN device_sessions s ON s.user_id = one.uid
           WHERE p.route = '/v1/internal-admin/users/force-password'
             AND json_type(p.b, '$.email') = 'VARCHAR'
             AND NOT (coalesce(json_type(p.b, '$.revokeSessions'), '') = 'BOOLEAN'
                      AND NOT json_extract(p.b, '$.revokeSessions')::BOOLEAN)),
m AS (SELECT * FROM logout UNION ALL SELECT * FROM staff UNION ALL SELECT * FROM change UNION ALL SELECT * FROM forced),
first AS (SELECT sid, arg_min(received_at, request_seq) AS at FROM m GROUP BY sid)
SELECT s.id, coalesce(s.revoked_at, first.at) AS revoked_at
FROM device_sessions s LEFT JOIN first ON first.sid = s.id
"""

RESET_ATTEMPTS = f"""
WITH {_REQ},
a AS (SELECT request_seq, received_at,
        CASE WHEN json_valid(body) AND json_type(body, '$.token') = 'VARCHAR'
             THEN json_extract_string(body, '$.token') END AS code
      FROM r WHERE method = 'POST' AND split_part(path, '?', 1) = '/v1/auth/reset-password'),
v AS (SELECT *, coalesce(regexp_full_match(code, '[0-9]{{6}}'), false) AS ok FROM a),
c AS (SELECT v.request_seq, t.id AS tid, t.user_id, t.tenant_id FROM v JOIN password_reset_tokens t
        ON v.ok AND t.token_hash = sha256(v.code) AND t.created_at <= v.received_at
       AND (t.used_at IS NULL OR t.used_at > v.received_at) AND t.expires_at >= v.received_at),
w AS (SELECT tid, min(request_seq) AS request_seq FROM c GROUP BY tid),
win AS (SELECT c.request_seq, arg_min(c.user_id, c.tid) AS user_id, arg_min(c.tenant_id, c.tid) AS tenant_id
        FROM c JOIN w USING (tid, request_seq) GROUP BY c.request_seq)
SELECT v.request_seq,
  CASE WHEN NOT v.ok THEN 'INVALID' WHEN win.request_seq IS NULL THEN 'INVALID_TOKEN' ELSE 'OK' END AS status,
  win.user_id, win.tenant_id
FROM v LEFT JOIN win USING (request_seq)
"""

_NINE = ("canManageCashiers", "canManageProducts", "canManageCategories", "canManageDiscounts",
         "canManageCustomers", "canEditTransactions", "canDeleteTransactions", "canAddExpenses", "canViewReports")
_CASHIER_TRUE = ("canManageProducts", "canManageCategories", "canEditTransactions", "canAddExpenses")


def _perm_map() -> str:
    entries = []
    for k in _NINE:
        default = "true" if k in _CASHIER_TRUE else "(role_v IN ('owner', 'admin'))"
        supplied = f"CASE WHEN json_type(b, '$.permissions.{k}') = 'BOOLEAN' THEN json_extract(b, '$.permissions.{k}')::BOOLEAN END"
        entries.append(f"'{k}': coalesce({supplied}, {default})")
    return "MAP {" + ", ".join(entries) + "}"


STAFF_CREATIONS = f"""
WITH {_REQ},
q AS (SELECT r.*, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM r
      WHERE method = 'POST' AND split_part(path, '?', 1) = '/v1/users'),
f AS (SELECT q.*,
        CASE WHEN json_type(b, '$.email') = 'VARCHAR' THEN json_extract_string(b, '$.email') END AS email_raw,
        CASE WHEN json_type(b, '$.role') = 'VARCHAR' THEN json_extract_string(b, '$.role') END AS role_v,
        coalesce(json_type(b, '$.pin'), 'NULL') <> 'NULL' AND coalesce(json_extract_string(b, '$.pin'), '') <> ''
          AS has_pin,
        coalesce(json_type(b, '$.password'), 'NULL') <> 'NULL'
          AND coalesce(json_extract_string(b, '$.password'), '') <> '' AS has_pw
      FROM q),
v AS (SELECT f.*, lower({_TRIM.format(c='email_raw')}) AS e,
  CASE WHEN NOT ({_CALLER.format(t='f')}) OR NOT {_LIVE.format(t='f')} THEN 'UNAUTHORIZED'
       WHEN NOT {_MANAGES_STAFF.format(t='f')} THEN 'FORBIDDEN'
       WHEN b IS NULL OR json_type(b) <> 'OBJECT'
         OR email_raw IS NULL
         OR NOT (NOT starts_with(email_raw, '.') AND NOT contains(email_raw, '..')
                 AND regexp_full_match(email_raw, '([A-Z0-9_''+\\-\\.]*)[A-Z0-9_+-]@([A-Z0-9][A-Z0-9\\-]*\\.)+[A-Z]{{2,}}', 'i'))
         OR NOT (coalesce(json_type(b, '$.name'), '') = 'VARCHAR' AND length(json_extract_string(b, '$.name')) > 0)
         OR (json_type(b, '$.phone') IS NOT NULL
             AND NOT (json_type(b, '$.phone') = 'VARCHAR' AND length(json_extract_string(b, '$.phone')) > 0))
         OR role_v IS NULL OR role_v NOT IN ('owner', 'admin', 'cashier')
         OR (json_type(b, '$.status') IS NOT NULL
             AND coalesce(json_extract_string(b, '$.status') NOT IN ('active', 'disabled')
                          OR json_type(b, '$.status') <> 'VARCHAR', true))
         OR (json_type(b, '$.permissions') IS NOT NULL AND (json_type(b, '$.permissions') <> 'OBJECT'
             OR len(list_filter(json_keys(b, '$.permissions'), lambda k: k NOT IN ({", ".join(f"'{k}'" for k in _NINE)}))) > 0
             OR len(list_filter(json_keys(b, '$.permissions'),
                    lambda k: json_type(b, '$.permissions.' || k) <> 'BOOLEAN')) > 0))
         THEN 'INVALID'
       WHEN role_v = 'cashier' AND NOT has_pin THEN 'PIN_REQUIRED'
       WHEN role_v = 'admin' AND NOT has_pin AND NOT has_pw THEN 'PASSWORD_OR_PIN_REQUIRED'
       WHEN EXISTS (SELECT 1 FROM users u WHERE lower(u.email) = lower({_TRIM.format(c='f.email_raw')}))
         THEN 'EMAIL_TAKEN'
  END AS pre
  FROM f),
firsts AS (SELECT e, min(request_seq) AS first_seq FROM v WHERE pre IS NULL GROUP BY e),
d AS (SELECT v.*, CASE WHEN pre IS NOT NULL THEN pre WHEN request_seq = firsts.first_seq THEN 'OK'
                       ELSE 'EMAIL_TAKEN' END AS status
      FROM v LEFT JOIN firsts USING (e))
SELECT request_seq, status, CASE WHEN status = 'OK' THEN e END AS email,
       CASE WHEN status = 'OK' THEN {_perm_map()} END AS permissions
FROM d
"""

ACCOUNT_ERASURES = f"""
WITH {_REQ},
q AS (SELECT r.*, split_part(path, '?', 1) AS p FROM r
      WHERE method = 'DELETE' AND (split_part(path, '?', 1) = '/v1/me'
            OR (regexp_full_match(split_part(path, '?', 1), '/v1/users/[^/]+')
                AND split_part(split_part(path, '?', 1), '/', 4) NOT IN ('upload-image', 'delete-image', 'count')))),
t AS (SELECT q.*, p = '/v1/me' AS me,
        CASE WHEN p = '/v1/me' THEN user_id ELSE url_decode(split_part(p, '/', 4)) END AS target
      FROM q),
j AS (SELECT t.*, u.id AS uid, u.role AS urole,
        CASE WHEN NOT ({_CALLER.format(t='t')}) OR NOT {_LIVE.format(t='t')} THEN 'UNAUTHORIZED'
             WHEN NOT t.me AND NOT {_MANAGES_STAFF.format(t='t')} THEN 'FORBIDDEN'
             WHEN u.id IS NULL THEN 'NOT_FOUND' END AS static,
        CASE WHEN NOT t.me AND t.target = t.user_id THEN 'SELF'
             WHEN NOT t.me AND u.role = 'owner' THEN 'OWNER' END AS refusal
      FROM t LEFT JOIN users u ON u.id = t.target AND u.tenant_id = t.tenant_id),
e AS (SELECT j.*, static IS NULL AND refusal IS NULL AS eligible, me AND urole = 'owner' AS shop FROM j),
sf AS (SELECT tenant_id, min(request_seq) AS shop_seq FROM e WHERE eligible AND shop GROUP BY tenant_id),
uf AS (SELECT uid, min(request_seq) AS user_seq FROM e WHERE eligible GROUP BY uid),
d AS (SELECT e.*, least(sf.shop_seq, uf.user_seq) AS gone_at FROM e
      LEFT JOIN sf ON sf.tenant_id = e.tenant_id LEFT JOIN uf ON uf.uid = e.uid),
s AS (SELECT d.*, CASE WHEN static IS NOT NULL THEN static
                       WHEN coalesce(gone_at < request_seq, false) THEN 'NOT_FOUND'
                       WHEN refusal IS NOT NULL THEN refusal ELSE 'OK' END AS status FROM d)
SELECT request_seq, status, CASE WHEN status = 'OK' AND shop THEN tenant_id END AS erased_tenant,
       CASE WHEN status = 'OK' THEN uid END AS erased_user
FROM s
"""
