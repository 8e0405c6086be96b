"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import random
import re
from datetime import UTC, date, datetime

import pytest

from platterhouse.functions import measures, text, times
from tests.support import evaluate

VALID_TIMESTAMPS = {
    "2024-02-29": datetime(2024, 2, 29),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-03-01T10:11:12Z": datetime(2024, 3, 1, 10, 11, 12),
    "2024-03-01 10:11:12.000034": datetime(2024, 3, 1, 10, 11, 12, 34),
    "2024-03-01T00:30:00.5+02:00": datetime(2024, 2, 29, 22, 30, 0, 500000),
    "2024-02-29 23:59:00-00:30": datetime(2024, 3, 1, 0, 29),
    "0001-01-01 00:00:00": datetime.min,
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024",
    "10:00",
    "2023-02-29",
    "0000-01-01",
    "2024-03-01Z",
    "2024-03-01\n",
    " 2024-03-01 10:11:12",
    "2024-03-01 10:11:1Z",
    "2024-03-01 10:11:60",
    "2024-03-01 10:11:12.1234567",
    "2024-03-01 10:11:12+02",
    "2024-03-01 10:11:12+24:00",
    "２０２４-03-01",
]


def test_parse_time_returns_utc_in_any_session_time_zone(strained_spark):
    assert evaluate(
        strained_spark, times.parse_time("t"), "t string", VALID_TIMESTAMPS
    ) == list(VALID_TIMESTAMPS.values())


def test_parse_time_returns_null_for_malformed_input(spark):
    assert evaluate(spark, times.parse_time("t"), "t string", INVALID_TIMESTAMPS) == [
        None
    ] * len(INVALID_TIMESTAMPS)


def test_parsers_match_python_on_fuzzed_input(spark):
    rng = random.Random(0)

    def mutate(original):
        chars = list(original)
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*"0123456789 -+:.TZ\t\0é", "", "00"]
            )
        return "".join(chars)

    def parse_with_python(candidate):
        pattern = (
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
        )
        try:
            parsed = datetime.fromisoformat(
                candidate if re.fullmatch(pattern, candidate) else ""
            )
        except ValueError:
            return None
        return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed

    inputs = [mutate(original) for original in VALID_TIMESTAMPS for _ in range(1500)]
    expected_dates = [
        (
            parsed.date()
            if len(candidate) == 10 and (parsed := parse_with_python(candidate))
            else None
        )
        for candidate in inputs
    ]
    assert evaluate(spark, times.parse_time("t"), "t string", inputs) == list(
        map(parse_with_python, inputs)
    )
    assert evaluate(spark, times.parse_day("t"), "t string", inputs) == expected_dates


@pytest.mark.parametrize("parse", [times.parse_day, times.parse_time])
def test_strict_parsing_allows_null_and_raises_on_malformed_input(spark, parse):
    assert evaluate(spark, parse("t", strict=True), "t string", [None]) == [None]
    with pytest.raises(Exception, match="Malformed .* text: 2024-3-1"):
        evaluate(spark, parse("t", strict=True), "t string", ["2024-3-1"])


def test_weeks_start_on_monday(spark):
    days = [date(2024, 3, 24), date(2024, 3, 25), date(1970, 1, 1)]
    mondays = [date(2024, 3, 18), date(2024, 3, 25), date(1969, 12, 29)]
    assert evaluate(spark, times.week_start("d"), "d date", days) == mondays


def test_normalize_status_trims_unicode_whitespace_and_lowercases(spark):
    statuses = {
        "\u00a0Completed\u3000\n": "completed",
        "IN  TRANSIT": "in  transit",
        " \t": "",
        None: None,
    }
    assert evaluate(spark, text.normalize_status("s"), "s string", statuses) == list(
        statuses.values()
    )


def test_rounded_rate_rounds_half_up_and_requires_positive_denominator(spark):
    rates = {
        (1, 32): 0.0313,
        (57, 800): 0.0713,
        (2, 3): 0.6667,
        (0, 5): 0.0,
        (1, 0): None,
        (None, None): None,
    }
    assert evaluate(
        spark, measures.rounded_rate("a", "b"), "a bigint, b bigint", rates
    ) == list(rates.values())


@pytest.mark.parametrize(
    ("tier", "labels"),
    [
        (
            measures.rating_tier,
            {None: "Low", 3.49: "Low", 3.5: "Medium", 4.19: "Medium", 4.2: "High"},
        ),
        (
            measures.order_volume_tier,
            {0: "No Orders", 1: "Low Volume", 10: "Medium Volume", 50: "High Volume"},
        ),
        (
            measures.temperature_category,
            {None: "No Data", 9.999: "Cold", 10 - 1e-12: "Moderate", 25: "Hot"},
        ),
        (
            measures.wind_category,
            {
                None: "No Data",
                0: "Calm",
                10: "Moderate Wind",
                30 - 1e-12: "Strong Wind",
            },
        ),
    ],
)
def test_tiers_include_their_lower_bound(spark, tier, labels):
    assert evaluate(spark, tier("x"), "x double", labels) == list(labels.values())
