"""Fetch weather API responses on the executors from a request plan."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from platterhouse.sources.schemas import SCHEMAS

# Request columns passed as URL query parameters.
REQUEST_PARAMETERS = (
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "hourly",
    "timezone",
)


def fetch_responses(
    requests_df: DataFrame,
    service_url: str,
    connections: int = 8,
    timeout_seconds: float = 60,
    open_url: Callable = urlopen,
) -> DataFrame:
    """Return one `weather_responses` row per distinct request in `weather_request_plan` or `weather_retry_plan`.

    At most `connections` requests run concurrently. A failed or incomplete request also produces a row,
    with its HTTP status or null, and is handled by the next retry plan. Every action on the result
    resends the requests, so write it to storage once and read it back.
    """
    schema = to_arrow_schema(SCHEMAS["weather_responses"])

    def send_request(request: dict) -> tuple[int | None, bytes | None]:
        if None in request.values():
            return None, None
        url = f"{service_url}?{urlencode({name: request[name] for name in REQUEST_PARAMETERS})}"
        try:
            with open_url(url, timeout=timeout_seconds) as response:
                return response.status, response.read()
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                status, body = send_request(request)
                payload = None if body is None else body.decode(errors="replace")
                now = datetime.now(UTC).replace(tzinfo=None)
                yield pa.record_batch(
                    [[request["outlet_id"]], [now], [status], [payload]], schema
                )

    distinct_df = requests_df.select("outlet_id", *REQUEST_PARAMETERS).distinct()
    return distinct_df.repartition(connections, *distinct_df.columns).mapInArrow(
        fetch_partition, SCHEMAS["weather_responses"]
    )
