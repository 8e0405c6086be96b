"""Parse stored weather API responses.

A valid response is a JSON object whose `hourly` field holds parallel arrays: `time` and one per
measure. Each response is accepted or rejected as a whole, as recorded in its `outcome`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from platterhouse.functions.times import parse_minute_timestamps
from platterhouse.operators.rows import with_column_no_pushdown
from platterhouse.sources.schemas import SCHEMAS, WEATHER_MEASURES

OUTCOME_OK = "ok"

# Spark ignores trailing content after the first JSON value. To detect it, wrap the payload in an array followed by
# a checksum that it cannot forge. The checksum is the second element only if the payload was exactly one value.
_CHECKSUM_SQL = "xxhash64(payload)"
_ENVELOPE_SQL = (
    f"""concat('{{"sealed":[', payload, ',{{"seal":', {_CHECKSUM_SQL}, '}}]}}')"""
)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Matches the start of a string, boolean, object or nested array after a JSON array's opening bracket.
_NON_NUMERIC_PATTERN = r'.["tf{\[]'


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response, adding its `outcome`, a `ts` array and one array per measure.

    The few payloads that do not match the expected schema are reparsed as variants. This is several times
    slower, but distinguishes malformed JSON from an invalid value and locates that value in its array.
    """
    typed_schema = _envelope_schema("array<string>", "array<double>")
    variant_schema = _envelope_schema("variant", "variant")
    measure_cols = {
        name: expr(f"get(_json.sealed, 0).hourly.{name}") for name in WEATHER_MEASURES
    }
    parsed_df = (
        responses_df.withColumn(
            "_json", from_json(expr(_ENVELOPE_SQL), typed_schema, _JSON_OPTIONS)
        )
        .withColumn("_misfit", from_json("_json.misfit", variant_schema, _JSON_OPTIONS))
        .withColumn(
            "_json",
            expr(
                f"IF(_json.misfit IS NULL, _json, try_cast(_misfit AS {typed_schema}))"
            ),
        )
        .withColumns(
            {
                "ts": parse_minute_timestamps("get(_json.sealed, 0).hourly.time"),
                **measure_cols,
            }
        )
    )

    too_short_sql = " OR ".join(
        f"coalesce(array_size({name}), 0) < array_size(ts)" for name in WEATHER_MEASURES
    )
    non_numeric_sql = " OR ".join(
        f"substring_index(to_json(get(_misfit.sealed, 0).hourly.{name}), ',', array_size(ts)) RLIKE r'{_NON_NUMERIC_PATTERN}'"
        for name in WEATHER_MEASURES
    )
    outcome_sql = f"""
        CASE
            WHEN outlet_id IS NULL THEN 'no_outlet'
            WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
            WHEN get(_json.sealed, 0) IS NULL OR NOT get(_json.sealed, 1).seal <=> {_CHECKSUM_SQL} THEN 'bad_json'
            WHEN coalesce(array_size(ts), 0) = 0 THEN 'no_hours'
            WHEN {too_short_sql} THEN 'short_list'
            WHEN exists(ts, time -> time IS NULL) OR {non_numeric_sql} THEN 'bad_value'
            ELSE '{OUTCOME_OK}'
        END"""
    return with_column_no_pushdown(parsed_df, "outcome", expr(outcome_sql)).drop(
        "_json", "_misfit"
    )


def explode_hourly_readings(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """One row per usable parsed answer and time in it, with `fetched_at`. Values past the last time are ignored."""
    array_cols = ", ".join(("ts", *WEATHER_MEASURES))
    valid_df = parsed_df.filter(f"outcome = '{OUTCOME_OK}'")
    readings_df = valid_df.selectExpr(
        "outlet_id",
        "fetched_at",
        f"inline(arrays_zip({array_cols}))",
        *passthrough_cols,
    )
    return readings_df.filter("ts IS NOT NULL")


def filter_invalid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid responses with their original columns and `outcome`."""
    return parsed_df.filter(f"outcome != '{OUTCOME_OK}'").select(
        *SCHEMAS["weather_responses"].names, "outcome"
    )


def drop_valid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Set the raw `payload` of valid responses to null to reduce storage."""
    return parsed_df.withColumn(
        "payload", expr(f"IF(outcome = '{OUTCOME_OK}', NULL, payload)")
    )


def _envelope_schema(time_type: str, measure_type: str) -> str:
    hourly_fields = ", ".join(
        [
            f"time: {time_type}",
            *(f"{name}: {measure_type}" for name in WEATHER_MEASURES),
        ]
    )
    return f"struct<sealed: array<struct<hourly: struct<{hourly_fields}>, seal: bigint>>, misfit: string>"
