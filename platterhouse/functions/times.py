"""Date and timestamp helpers. All values are timezone-naive UTC, so the session time zone has no effect.

The exports provide both as strings:

* a date string is a valid calendar date formatted as `yyyy-MM-dd`;
* a timestamp string is a date string, optionally followed by a space or `T`, `HH:mm:ss`, a fraction of up to
  six digits, and `Z` or a `±HH:mm` offset.

Anything else is malformed. Spark's casts are much more lenient (padding, a bare year, single-digit
fields) and ignore offsets, so these parsers validate the format before casting.

Each function takes column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Also the fallback for orders whose timestamp cannot be parsed.
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
EPOCH_DAY = "DATE '1970-01-01'"

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"


def parse_day(text: str, strict: bool = False) -> Column:
    """Parse a date string. Malformed input returns null, or raises an error if `strict`."""
    return expr(day_sql(text, strict))


def parse_time(text: str, strict: bool = False) -> Column:
    """Parse a timestamp string to UTC. Malformed input returns null, or raises an error if `strict`."""
    return expr(time_sql(text, strict))


def day_sql(text: str, strict: bool = False) -> str:
    """Return the SQL expression for `parse_day`."""
    parsed = (
        f"IF({_matches_format_sql(text, '9999-99-99')}, try_cast({text} AS date), NULL)"
    )
    return _raise_if_malformed_sql(parsed, text, "day") if strict else parsed


def time_sql(text: str, strict: bool = False) -> str:
    """Return the SQL expression for `parse_time`."""
    parsed = f"""
        CASE
            WHEN {_matches_format_sql(text, "9999-99-99 99:99:99")} THEN try_cast({text} AS timestamp_ntz)
            WHEN {text} NOT RLIKE r'{_TIMESTAMP_PATTERN}' THEN NULL
            WHEN length({text}) > 19 AND substr({text}, -6, 1) IN ('+', '-')
                THEN try_cast(substr({text}, 1, length({text}) - 6) AS timestamp_ntz)
                    - cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)
            ELSE try_cast(substring_index({text}, 'Z', 1) AS timestamp_ntz)
        END"""
    return _raise_if_malformed_sql(parsed, text, "time") if strict else parsed


def parse_minute_timestamps(string_array: str) -> Column:
    """Parse an array of `yyyy-MM-ddTHH:mm` strings, returning null for each malformed element."""
    is_well_formed = _matches_format_sql("text", "9999-99-99T99:99")
    return expr(
        f"transform({string_array}, text -> IF({is_well_formed}, try_cast(text AS timestamp_ntz), NULL))"
    )


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date({timestamp})")


def week_start(day: str) -> Column:
    """Return the Monday on or before `day`."""
    return expr(f"trunc({day}, 'week')")


def to_epoch_hour(timestamp: str) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    return expr(f"unix_date(date({timestamp})) * 24 + hour({timestamp})")


def to_epoch_minute(timestamp: str) -> Column:
    """Convert a timestamp to minutes since the epoch, rounded down."""
    return expr(
        f"unix_date(date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp})"
    )


def hour_start(epoch_hour: str) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return expr(f"{EPOCH} + ({epoch_hour}) * INTERVAL 1 HOUR")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return expr(f"({end} - {start}) div INTERVAL 1 SECOND")


def _matches_format_sql(text: str, template: str) -> str:
    """Return a SQL predicate on length, separators and last digit; a later cast validates the other digits.

    Single-byte comparisons are much cheaper than a regular expression, and nearly all rows pass.
    """

    def byte_at(position: int) -> str:
        return f"substr(binary({text}), {position}, 1)"

    predicates = [f"octet_length({text}) = {len(template)}", f"{text} >= '0001'"]
    predicates += [
        f"{byte_at(position)} = binary('{char}')"
        for position, char in enumerate(template, 1)
        if char != "9"
    ]
    predicates += [
        f"{byte_at(len(template))} >= binary('0')",
        f"{byte_at(len(template))} <= binary('9')",
    ]
    return " AND ".join(predicates)


def _raise_if_malformed_sql(parsed: str, text: str, type_label: str) -> str:
    return f"coalesce({parsed}, IF({text} IS NULL, NULL, raise_error('Malformed {type_label} text: ' || {text})))"
