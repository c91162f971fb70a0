"""Reference SQL for the settings-edit jobs, for checking them on an independent engine."""

from tilldesk.plans.access_sql import _EMAIL_OK

_EDITS = f"""
r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests ORDER BY request_seq),
q AS (SELECT r.*, CASE WHEN json_valid(body) THEN body::JSON END AS b,
        EXISTS (SELECT 1 FROM device_sessions s WHERE s.id = r.session_id AND s.user_id = r.user_id
                AND s.tenant_id = r.tenant_id AND s.created_at <= r.received_at
                AND (s.revoked_at IS NULL OR s.revoked_at > r.received_at)) AS live
      FROM r WHERE method = 'PATCH' AND split_part(path, '?', 1) = '/v1/business-settings'),
f AS (SELECT q.*,
        json_type(b, '$.businessName') AS t_name, json_extract_string(b, '$.businessName') AS v_name,
        json_type(b, '$.businessAddress') AS t_addr, json_extract_string(b, '$.businessAddress') AS v_addr,
        json_type(b, '$.businessPhone') AS t_phone, json_extract_string(b, '$.businessPhone') AS v_phone,
        json_type(b, '$.businessEmail') AS t_email, json_extract_string(b, '$.businessEmail') AS v_email,
        json_type(b, '$.businessCity') AS t_city, json_extract_string(b, '$.businessCity') AS v_city,
        json_type(b, '$.operationalOpenTime') AS t_open, json_extract_string(b, '$.operationalOpenTime') AS v_open,
        json_type(b, '$.operationalCloseTime') AS t_close, json_extract_string(b, '$.operationalCloseTime') AS v_close
      FROM q),
st AS (SELECT f.*,
  CASE WHEN tenant_id IS NULL OR user_id IS NULL OR session_id IS NULL OR role IS NULL OR NOT live THEN 'UNAUTHORIZED'
       WHEN role = 'cashier' THEN 'FORBIDDEN'
       WHEN b IS NULL OR json_type(b) <> 'OBJECT'
         OR (t_name IS NOT NULL AND NOT (t_name = 'VARCHAR' AND length(v_name) > 0))
         OR (t_addr IS NOT NULL AND NOT (t_addr = 'VARCHAR' AND length(v_addr) > 0))
         OR (t_phone IS NOT NULL AND NOT (t_phone = 'VARCHAR' AND length(v_phone) > 0))
         OR (t_email IS NOT NULL AND NOT (t_email = 'VARCHAR' AND coalesce({_EMAIL_OK.format(c='v_email')}, false)))
         OR (t_city IS NOT NULL AND t_city <> 'VARCHAR')
         OR (t_open IS NOT NULL AND NOT (t_open = 'VARCHAR' AND regexp_full_match(v_open, '\\d{{2}}:\\d{{2}}')))
         OR (t_close IS NOT NULL AND NOT (t_close = 'VARCHAR' AND regexp_full_match(v_close, '\\d{{2}}:\\d{{2}}')))
         THEN 'INVALID'
       WHEN len(json_keys(b)) = 0 THEN 'NO_CHANGES'
       WHEN EXISTS (SELECT 1 FROM business_settings x WHERE x.id = 'business_' || f.tenant_id
                    AND x.deleted_at IS NOT NULL) THEN 'DELETED'
       ELSE 'OK' END AS status
  FROM f),
ok AS (SELECT * FROM st WHERE status = 'OK'),
agg AS (SELECT 'business_' || tenant_id AS sid, tenant_id,
          arg_max(v_name, request_seq) FILTER (WHERE v_name IS NOT NULL) AS v_name,
          arg_max(v_addr, request_seq) FILTER (WHERE v_addr IS NOT NULL) AS v_addr,
          arg_max(v_phone, request_seq) FILTER (WHERE v_phone IS NOT NULL) AS v_phone,
          arg_max(v_email, request_seq) FILTER (WHERE v_email IS NOT NULL) AS v_email,
          arg_max(v_city, request_seq) FILTER (WHERE v_city IS NOT NULL) AS v_city,
          arg_max(v_open, request_seq) FILTER (WHERE v_open IS NOT NULL) AS v_open,
          arg_max(v_close, request_seq) FILTER (WHERE v_close IS NOT NULL) AS v_close,
          count(*) AS n, arg_min(received_at, request_seq) AS first_at, arg_min(user_id, request_seq) AS first_by,
          arg_max(received_at, request_seq) AS last_at, arg_max(user_id, request_seq) AS last_by
        FROM ok GROUP BY tenant_id)
"""

UPSERTED_BUSINESS_SETTINGS = f"""
WITH {_EDITS}
SELECT coalesce(s.id, a.sid) AS id, coalesce(s.tenant_id, a.tenant_id) AS tenant_id,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.v_name, s.business_name) ELSE coalesce(a.v_name, '') END
    AS business_name,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.v_addr, s.business_address) ELSE coalesce(a.v_addr, '') END
    AS business_address,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.v_phone, s.business_phone) ELSE coalesce(a.v_phone, '') END
    AS business_phone,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.v_email, s.business_email) ELSE coalesce(a.v_email, '') END
    AS business_email,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.v_city, s.business_city) ELSE coalesce(a.v_city, '') END
    AS business_city,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.v_open, s.operational_open_time) ELSE coalesce(a.v_open, '00:00') END
    AS operational_open_time,
  CASE WHEN s.id IS NOT NULL THEN coalesce(a.v_close, s.operational_close_time) ELSE coalesce(a.v_close, '23:59') END
    AS operational_close_time,
  CASE WHEN s.id IS NOT NULL THEN s.tax_rate ELSE 0 END::INTEGER AS tax_rate,
  CASE WHEN s.id IS NOT NULL THEN s.currency ELSE 'IDR' END AS currency,
  s.logo, s.loyalty_per_amount, s.loyalty_base_amount, s.loyalty_points_per_base, s.loyalty_rounding_mode,
  s.loyalty_point_value, s.vip_loyalty_base_amount, s.vip_loyalty_points_per_base, s.wholesale_loyalty_base_amount,
  s.wholesale_loyalty_points_per_base,
  CASE WHEN s.id IS NOT NULL THEN s.created_at ELSE a.first_at END AS created_at,
  CASE WHEN a.n IS NOT NULL THEN a.last_at ELSE s.updated_at END AS updated_at,
  CASE WHEN s.id IS NOT NULL THEN s.created_by ELSE a.first_by END AS created_by,
  CASE WHEN a.n IS NOT NULL THEN a.last_by ELSE s.updated_by END AS updated_by,
  s.deleted_at,
  CASE WHEN s.id IS NOT NULL THEN s.updated_seq + coalesce(a.n, 0) ELSE a.n END::BIGINT AS updated_seq
FROM business_settings s FULL OUTER JOIN agg a ON s.id = a.sid
"""

_PRINTER_TEXT = ("printerName", "receiptHeader", "receiptFooter")
_PRINTER_NULLABLE = ("printerIP", "printerLogo", "lastConnectedDeviceAddress", "lastConnectedDeviceName")
_PRINTER_FLAGS = ("printLogo", "printCustomerCopy", "showTax", "showPaymentMethod", "showWatermark",
                  "showSequenceNumber", "showTableNumber")


def _valid_printer_body() -> str:
    checks = ["json_type(b) = 'OBJECT'", "len(json_keys(b)) > 0"]
    for k in _PRINTER_TEXT:
        checks.append(f"coalesce(json_type(b, '$.{k}'), 'VARCHAR') = 'VARCHAR'")
    for k in _PRINTER_NULLABLE:
        checks.append(f"coalesce(json_type(b, '$.{k}'), 'NULL') IN ('NULL', 'VARCHAR')")
    for k in _PRINTER_FLAGS:
        checks.append(f"coalesce(json_type(b, '$.{k}'), 'BOOLEAN') = 'BOOLEAN'")
    checks.append("coalesce(json_extract_string(b, '$.paperSize') IN ('58mm', '80mm'), "
                  "json_type(b, '$.paperSize') IS NULL)")
    checks.append("(json_type(b, '$.printerPort') IS NULL OR json_type(b, '$.printerPort') = 'NULL' "
                  "OR (json_type(b, '$.printerPort') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                  "    AND json_extract(b, '$.printerPort')::DOUBLE = floor(json_extract(b, '$.printerPort')::DOUBLE)) "
                  "OR (json_type(b, '$.printerPort') = 'VARCHAR' "
                  "    AND regexp_full_match(trim(json_extract_string(b, '$.printerPort')), "
                  "'[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
                  "    AND TRY_CAST(trim(json_extract_string(b, '$.printerPort')) AS DOUBLE) = "
                  "floor(TRY_CAST(trim(json_extract_string(b, '$.printerPort')) AS DOUBLE))))")
    return " AND ".join(checks)


def _last(key: str, cast: str = "") -> str:
    value = f"json_extract_string(b, '$.{key}')"
    if cast == "bool":
        value = f"CASE WHEN json_type(b, '$.{key}') = 'BOOLEAN' THEN json_extract(b, '$.{key}')::BOOLEAN END"
    return f"arg_max({value}, request_seq) FILTER (WHERE {value} IS NOT NULL)"


PRINTER_SETTINGS_AFTER_EDITS = f"""
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM api_requests ORDER BY request_seq),
q AS (SELECT r.*, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM r
      WHERE method = 'PATCH' AND split_part(path, '?', 1) = '/v1/printer-settings'
        AND tenant_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL AND role IS NOT NULL
        AND EXISTS (SELECT 1 FROM device_sessions s WHERE s.id = r.session_id AND s.user_id = r.user_id
                    AND s.tenant_id = r.tenant_id AND s.created_at <= r.received_at
                    AND (s.revoked_at IS NULL OR s.revoked_at > r.received_at))),
c AS (SELECT * FROM q WHERE b IS NOT NULL AND {_valid_printer_body()}),
a AS (SELECT tenant_id, count(*) AS n,
        {_last('printerName')} AS printer_name, {_last('printerIP')} AS printer_ip,
        arg_max(TRY_CAST(trim(json_extract_string(b, '$.printerPort')) AS DOUBLE)::INTEGER, request_seq)
          FILTER (WHERE TRY_CAST(trim(json_extract_string(b, '$.printerPort')) AS DOUBLE) IS NOT NULL) AS printer_port,
        {_last('paperSize')} AS paper_size, {_last('printLogo', 'bool')} AS print_logo,
        {_last('printCustomerCopy', 'bool')} AS print_customer_copy, {_last('receiptHeader')} AS receipt_header,
        {_last('receiptFooter')} AS receipt_footer, {_last('showTax', 'bool')} AS show_tax,
        {_last('showPaymentMethod', 'bool')} AS show_payment_method, {_last('showWatermark', 'bool')} AS show_watermark,
        {_last('showSequenceNumber', 'bool')} AS show_sequence_number,
        {_last('showTableNumber', 'bool')} AS show_table_number
      FROM c GROUP BY tenant_id)
SELECT t.id AS tenant_id, coalesce(a.printer_name, 'Default Printer') AS printer_name, a.printer_ip,
  a.printer_port, CASE WHEN a.paper_size = '80mm' THEN '80mm' ELSE '58mm' END AS paper_size,
  coalesce(a.print_logo, false) AS print_logo, coalesce(a.print_customer_copy, false) AS print_customer_copy,
  coalesce(a.receipt_header, '') AS receipt_header, coalesce(a.receipt_footer, '') AS receipt_footer,
  coalesce(a.show_tax, false) AS show_tax, coalesce(a.show_payment_method, true) AS show_payment_method,
  coalesce(a.show_watermark, true) AS show_watermark, coalesce(a.show_sequence_number, true) AS show_sequence_number,
  coalesce(a.show_table_number, true) AS show_table_number, coalesce(a.n, 0)::BIGINT AS updated_seq
FROM tenants t LEFT JOIN a ON a.tenant_id = t.id
"""
