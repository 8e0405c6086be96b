"""Test fetching weather data from a fake API with synthetic responses. No network calls are made."""

import io
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

from platterhouse.weather.planning import weather_request_plan
from platterhouse.weather.service import fetch_responses
from tests.support import collect_sorted, write_tables


def test_returns_one_row_per_distinct_request_including_failures(spark, tmp_path):
    def fake_urlopen(url, timeout):
        params = {
            name: value for name, [value] in parse_qs(urlsplit(url).query).items()
        }
        if params["latitude"] == "2.0":
            raise HTTPError(url, 429, "Too Many Requests", {}, None)
        if params["latitude"] == "3.0":
            raise TimeoutError(timeout)
        response = io.BytesIO(
            "{longitude} {start_date} {end_date} {hourly} {timezone}".format(
                **params
            ).encode()
        )
        response.status = 200
        return response

    outlets = [
        (outlet_id, 1, "Corner", float(outlet_id), 11.5, None)
        for outlet_id in (1, 1, 2, 3)
    ]
    ratings = [("2024-03-01", 1, 1, 1.0), ("2024-03-04", 1, 1, 1.0)]
    requests_df = weather_request_plan(
        spark, write_tables(tmp_path, outlets=outlets, ratings_agg=ratings)
    )
    requests_df = requests_df.union(
        requests_df.filter("outlet_id = 3")
        .replace({3: 4}, subset="outlet_id")
        .replace(11.5, None)
    )
    responses_df = fetch_responses(
        requests_df,
        "https://weather.invalid/archive",
        connections=2,
        open_url=fake_urlopen,
    )
    assert collect_sorted(responses_df, "outlet_id", "http_status", "payload") == [
        (
            1,
            200,
            "11.5 2024-03-01 2024-03-04 temperature_2m,relative_humidity_2m,wind_speed_10m UTC",
        ),
        (2, 429, None),
        (3, None, None),
        (4, None, None),
    ]
