"""String normalization for names, codes and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted values for an order's status.
ORDER_STATUSES = ("completed", "cancelled", "pending", "processing")


def strip(text: str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return expr(strip_sql(text))


def lower_case(text: str) -> Column:
    """Convert to lowercase using the Unicode root locale, regardless of the system locale."""
    return expr(_convert_case_sql("lower", text))


def normalize_status(status: str) -> Column:
    """Trim and lowercase order statuses. Most values are already normalized and take a fast path."""
    return expr(normalize_status_sql(status))


def strip_sql(text: str) -> str:
    """Return the SQL expression for `strip`."""
    escaped = "".join(rf"\u{ord(char):04x}" for char in WHITE_SPACE)
    return f"btrim({text}, '{escaped}')"


def normalize_status_sql(status: str) -> str:
    """Return the SQL expression for `normalize_status`."""
    return f"IF({status} IN {ORDER_STATUSES}, {status}, {_convert_case_sql('lower', strip_sql(status))})"


def normalize_country_sql(country: str) -> str:
    """Return a SQL expression that trims and uppercases a country code."""
    return _convert_case_sql("upper", strip_sql(country))


def _convert_case_sql(function_name: str, text: str) -> str:
    return f"collate({function_name}(collate({text}, 'UNICODE')), 'UTF8_BINARY')"
