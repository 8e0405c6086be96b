"""Small raw tables in which nearly every row is an edge case. All data, including the corrupted text, is synthetic.

Columns have low cardinality, so ties, duplicates and nulls are common. Listing 1 is a hot key.
"""

import json
import random
from datetime import date, datetime, timedelta

from platterhouse.sources.schemas import FEEDS

DAYS = [
    date(2024, 3, day)
    for day in (1, 2, 3, 4, 9, 10, 11, 12, 16, 17, 18, 24, 25, 26, 31)
] + [date(2024, 4, 2)]
TIMES_OF_DAY = [
    "00:00:00",
    "00:10:00",
    "02:30:00",
    "02:45:00",
    "02:45:00.000001",
    "03:00:00.5",
    "07:59:59",
    "23:55:00",
]
MALFORMED_TIMESTAMPS = [
    "",
    "2024",
    "10:00",
    "2024-02-30",
    " 2024-03-01",
    "2024-3-1",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00",
]
MEAN_RATINGS = [-0.1, 0.0, 3.49, 3.5, 4.19, 4.2, 5.0, 5.1]
STATUSES = ["completed", "cancelled"] * 4 + [
    "\tCompleted\n",
    "CANCELLED\u00a0",
    "pending",
    "on  way",
    "ANNULÉ",
    " ",
]
NAMES = [
    "Noodle Bar",
    " noodle bär\u3000",
    "NOODLE BAR 2",
    "Noodle",
    'Curry, "Hot"',
    "寿司 😀",
    "寿司",
    " ",
]

# Clusters across the antimeridian, at a pole and in a town, followed by placeholder and out-of-range coordinates.
COORDINATES = [
    (10.0, 179.9998),
    (10.0, -179.9998),
    (10.0005, 180.0),
    (10.003, -179.999),
    (10.05, 179.99),
    (90.0, 0.0),
    (89.9996, 135.0),
    (89.998, -45.0),
    (48.0, 11.0),
    (48.0, 11.0),
    (48.0005, 11.0),
    (47.9995, 11.0),
    (48.003, 11.0),
    (48.008, 11.0),
    (0.0, 0.0),
    (0.0, 0.0004),
    (91.0, 11.0),
    (48.0, -180.5),
]


def tables(seed=1):
    """Generate the rows of every raw table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    rows_by_table = {
        "platforms": [
            (1, " Delivery\t", "Alpha\u00a0", " de\n"),
            (2, None, "", "ıs"),
            (3, "Pickup", "Alpha", None),
        ],
        "orgs": rng.rows(14, lambda: rng.randint(1, 4), NAMES, rng.creation),
        "outlets": [
            (outlet_id, org_id, name, *(coordinates or (None, 11.0)), created_at)
            for outlet_id, org_id, name, coordinates, created_at in rng.rows(
                90, range(1, 41), range(1, 6), NAMES, COORDINATES, rng.creation
            )
        ],
        "listings": [
            (1, 1, 1, "1969-12-31"),
            *rng.rows(
                50, range(2, 20), [1, 1, 2, 3, 4, 5, 77], [1, 1, 2, 9], rng.creation
            ),
        ],
        "listing_orders": rng.rows(
            2500, range(1, 400), rng.listing, rng.time, STATUSES
        ),
        "orders_daily": rng.rows(500, rng.day, rng.listing, range(-1, 5), rng.time),
        "rank_snapshots": rng.rows(
            1200,
            rng.listing,
            rng.day,
            rng.time,
            [True, False],
            [-1, 0, 1, 2, 3, 8, 9999],
        ),
        "ratings_agg": rng.rows(500, rng.day, rng.listing, range(-1, 6), MEAN_RATINGS),
        "weather": [rng.reading() for _ in range(900)],
        "weather_responses": [rng.response() for _ in range(200)],
    }
    return {**rows_by_table, "csv_lines": _csv_lines(rng, rows_by_table)}


class _RandomDataGenerator(random.Random):
    def rows(self, count, *columns):
        """Generate rows by sampling each column from a sequence or callable, adding some nulls and duplicate rows."""
        rows = [tuple(self.value(column) for column in columns) for _ in range(count)]
        return rows + self.choices(rows, k=count // 8)

    def value(self, column):
        if self.random() < 0.05:
            return None
        return column() if callable(column) else self.choice(column)

    def listing(self):
        return 1 if self.random() < 0.35 else self.randint(2, 22)

    def day(self):
        return (
            self.choice([*MALFORMED_TIMESTAMPS, "2024-03-01 00:00:00"])
            if self.random() < 0.05
            else str(self.choice(DAYS))
        )

    def time(self):
        if self.random() < 0.05:
            return self.choice([*MALFORMED_TIMESTAMPS, *map(str, DAYS)])
        utc_offset = self.choice(["", "", "", "", "Z", "+02:30", "-00:15"])
        return f"{self.choice(DAYS)}{self.choice(' T')}{self.choice(TIMES_OF_DAY)}{utc_offset}"

    def creation(self):
        early_timestamps = ["2023-12-31", "2024-01-01T01:00:00+01:00", "2024-01-01"]
        return self.time() if self.random() < 0.3 else self.choice(early_timestamps)

    def hour(self):
        return datetime.fromisoformat(str(self.choice(DAYS))) + timedelta(
            hours=self.choice([0, 1, 2, 3, 7, 23])
        )

    def measure(self):
        return self.value([-3.5, 9.9, 10.0, 10.1, 25.0, 30.0, 41.0])

    def reading(self):
        outlet_id = self.choice([1, 1, 1, 2, 3, 4, self.randint(5, 45)])
        return (
            outlet_id,
            self.hour() + timedelta(minutes=self.choice([0, 0, 0, 30])),
            *(self.measure() for _ in range(3)),
        )

    def response(self):
        hourly = {
            "time": [
                f"{self.hour() - timedelta(days=self.choice([0, 0, 40])):%Y-%m-%dT%H:%M}"
                for _ in range(4)
            ]
        }
        for name in ("temperature_2m", "relative_humidity_2m", "wind_speed_10m"):
            hourly[name] = [self.measure() for _ in range(self.choice([4, 4, 5]))]
        malformed_fields = [
            {"time": []},
            {"time": None},
            {"time": ["2024-02-30T00:00"]},
            {"time": ["2024-03-01T00:00:00"]},
            {"time": [None]},
            {"wind_speed_10m": [1, 2]},
            {"wind_speed_10m": None},
            {"temperature_2m": [1, "2", 3, 4]},
            {"temperature_2m": [1, 2, True, 4]},
            {"temperature_2m": ["NaN", {"a": [2]}, [3], 4]},
            {"temperature_2m": [1, 2, 3, 4, "past the last time"]},
            {"temperature_2m": [1, "", 3, 4], "wind_speed_10m": [1]},
        ]
        payload = json.dumps(
            {
                "elevation": 3,
                "hourly": hourly | self.choice([*malformed_fields, *[{}] * 14]),
            }
        )
        corrupt_payloads = [
            payload[:-9],
            f"{payload} x",
            f"[{payload}]",
            payload.replace("hourly", "Hourly"),
        ]
        payload = self.value(
            [*corrupt_payloads, "<html>", "", "null", "{}", *[payload] * 24]
        )
        fetched_at = datetime(2024, 4, self.randint(3, 4))
        return (
            self.value([1, 1, 2, 3, 88]),
            fetched_at,
            self.value([200] * 8 + [399, 400]),
            payload,
        )


def _csv_lines(rng, rows_by_table):
    """Generate the next CSV batch: two files per feed, mixing rows sampled from the raw tables with malformed lines."""
    incoming_rows = {
        **rows_by_table,
        "outlets": [
            (rng.randint(30, 50), *row[1:]) for row in rows_by_table["outlets"]
        ],
    }
    lines = []
    for file_id, feed in enumerate([*FEEDS.values()] * 2):
        records = [
            ",".join(map(_format_csv_field, row))
            for row in rng.choices(incoming_rows[feed.table], k=20)
        ]
        malformed_lines = [
            "",
            "1",
            f"{records[0]},1",
            ",".join("x" * len(feed.header)),
            "," * (len(feed.header) - 1),
        ]
        content = [",".join(feed.header), *records, *malformed_lines]
        lines += [
            (file_id, line_number, feed.name, line)
            for line_number, line in enumerate(content, 1)
        ]
    return [*lines, (99, 1, "unknown", "a,b"), (99, 2, "unknown", "1,2")]


def _format_csv_field(value):
    text = "" if value is None else str(value).replace("\n", " ")
    return '"' + text.replace('"', '""') + '"' if "," in text or value == "" else text
