"""String rules shared by validation and request handling.

All are Spark Column expressions (JVM side, inside whole-stage codegen).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's String.prototype.trim sees it: ASCII white space,
# every Unicode space separator and the byte-order mark.
_WS = r"[\s\p{Z}\x{FEFF}]"

# E-mail shape accepted for account and settings e-mails (case-insensitive).
EMAIL_PATTERN = r"(?i)^(?!\.)(?!.*\.\.)([A-Z0-9_'+\-\.]*)[A-Z0-9_+-]@([A-Z0-9][A-Z0-9\-]*\.)+[A-Z]{2,}$"

# Opening hours: exactly two digits, a colon, two digits ('99:99' passes).
HHMM_PATTERN = r"^\d{2}:\d{2}$"

# A uuid: hex groups 8-4-4-4-12, any case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def js_trim(c: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def is_email(c: Column) -> Column:
    """True when ``c`` has e-mail shape; false for null."""
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def is_hhmm(c: Column) -> Column:
    return F.coalesce(c.rlike(HHMM_PATTERN), F.lit(False))


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def normalized_email(c: Column) -> Column:
    """The lookup form of an e-mail: trimmed of white space and lower-cased."""
    return F.lower(js_trim(c))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text with six fraction digits and a trailing Z."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def url_decode_path(c: Column) -> Column:
    """Percent-decode a path segment: '+' stays '+'; undecodable text gives null."""
    return F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def url_decode_form(c: Column) -> Column:
    """Percent-decode a query-string key or value: '+' is a space; undecodable text is kept."""
    return F.coalesce(F.try_url_decode(c), c)
