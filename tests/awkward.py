"""Small edge-case datasets sampled from pools of values. All data, including the malformed text, is synthetic.

Keys have low cardinality, so duplicates and ties are common.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from math import nan
from pathlib import Path

import pyarrow.parquet as pq

from fairweather.schemas import DATASET_SCHEMAS
from tests.support import create_arrow_table

TRACKED_CITIES = [
    "Alba",
    "Alba",
    "Alba",
    'Bel, "le Haut"',
    "Großau",
    "Écluse ",
    "Нова",
    "𐐀ster",
    "ﬀort",
    "Two\nLines",
]
CITY_NAMES = [*TRACKED_CITIES, "alba", "Alba ", "Écluse ", "Nowhere", "", None]
# Covers a leap day, a daylight saving time transition and a year boundary.
DAYS = [
    start + timedelta(days=offset)
    for start in (
        date(2024, 2, 27),
        date(2024, 3, 29),
        date(2024, 8, 13),
        date(2023, 12, 30),
    )
    for offset in range(4)
]
RUN_DAYS = [date(2024, 3, 1), date(2024, 3, 31), date(2024, 12, 23), date(2024, 12, 24)]
TEMPERATURES = [
    -50.0,
    -10.5,
    -0.5,
    0.0,
    10.0,
    15.0,
    18.0,
    22.0,
    22.005,
    24.25,
    28.0,
    28.1,
    35.0,
    38.0,
    60.0,
]
HUMIDITIES = [0.0, 29.9, 30.0, 40.0, 55.55, 70.0, 80.0, 90.0, 100.0]
PRECIPITATION_VALUES = [0.0, 1.0, 1.005, 5.0, 7.5, 30.0, 50.0, 80.0, 120.0, 9999.995]
WIND_SPEEDS = [0.0, 2.675, 15.0, 19.9, 20.0, 25.0, 35.0, 200.0]
NUMERIC_STRINGS = [
    "22.5",
    " 7 ",
    "-3.25",
    "+4",
    "1e1",
    ".5",
    "50",
    "99.",
    "0",
    "18.05",
    "61",
    "2.15",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "12,5",
    "3f",
    "1d",
    "19.4°",
    "--",
]
INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "17/06/2024",
    "2024-3-1",
    "2024-03-01 ",
    "2024-03-01\n",
    "2024",
]


class RandomValueGenerator(random.Random):
    """Generates random values for the edge-case datasets."""

    def mostly(self, typical_values, edge_values):
        return self.choice(edge_values if self.random() < 0.15 else typical_values)

    def measure(self, typical_values):
        return self.mostly(typical_values, [None, nan, -999.0, -0.1, 255.0])

    def moment(self, days):
        return datetime.combine(
            self.choice(days), self.choice([time(2, 30), time(23, 59, 59, 999999)])
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def ids(self, count):
        return self.sample(range(2**40, 2**40 + 10 * count), count)

    def record(self):
        measurement_fields = ("temperature", "humidite", "pression", "vent_vitesse")
        return {
            "ville": self.choice(CITY_NAMES),
            "pays": self.choice(["XA", "", None]),
            "heure": "12:00:00",
            "description": self.choice(
                [' dit "vent", fort ', "back\\slash", "a\r\nb", "", None]
            ),
            **{
                name: self.mostly(NUMERIC_STRINGS, INVALID_NUMBERS)
                for name in measurement_fields
            },
        }

    def date_text(self):
        return self.mostly(
            [day.isoformat() for day in DAYS] + ["2023-03-30"], INVALID_DATES
        )

    def damaged(self, text):
        return self.mostly(
            [text],
            [text[: self.randrange(len(text))], f"{text} x", f" {text}\n", "null", "7"],
        )

    def body(self):
        def generate_number():
            return self.mostly(
                [*TEMPERATURES, 3, 55], [None, "12.5", "NaN", True, [1], {"a": 1}]
            )

        def generate_weather():
            return self.choice(
                [[], [{"description": "é"}, {"description": "second"}], [{}], None]
            )

        def generate_entry():
            measurements = {
                name: generate_number()
                for name in ("temp", "humidity", "pressure", "wind_speed")
            }
            return {
                "dt": self.choice([0, 1711852200, None]),
                **measurements,
                "weather": generate_weather(),
            }

        fields = {
            "name": self.choice(CITY_NAMES),
            "coord": self.mostly(
                [{"lat": generate_number(), "lon": generate_number()}], [None, {}]
            ),
            "sys": {"country": self.choice(["XA", "", None])},
            "main": {
                name: generate_number() for name in ("temp", "humidity", "pressure")
            },
            "wind": self.mostly([{"speed": generate_number()}], ["calm", []]),
            "weather": generate_weather(),
            "data": self.mostly(
                [[generate_entry()], [generate_entry(), generate_entry()]],
                [[], None, [None]],
            ),
            "message": self.choice(["needs a SubScription", "bad key", None]),
            "help": {"message": "subscription"},
        }
        return self.damaged(
            json.dumps(
                {name: value for name, value in fields.items() if self.random() < 0.9}
            )
        )


def _generate_cities(pick):
    names = [*TRACKED_CITIES, "Silent", ""]
    return [
        (
            city_id,
            name,
            pick.choice(["XA", "XA", "XB", None]),
            pick.choice([48.123456785, -0.000000005, 100.0, nan, None]),
            pick.choice([2.35, -179.999999995, None]),
            pick.choice(["UTC+01:00", None]),
            pick.choice(["arid", "oceanic", None]),
        )
        for city_id, name in zip(pick.ids(len(names)), names, strict=True)
    ]


def _generate_aliases(pick):
    return pick.with_copies(
        [(pick.choice(CITY_NAMES), pick.choice(CITY_NAMES)) for _ in range(30)]
    )


def _generate_responses(pick):
    def generate_response(response_id):
        fetched_at = pick.moment(RUN_DAYS[:2])
        target_date = pick.mostly(
            [fetched_at.date() - timedelta(days=n) for n in (0, 1, 2, 30, 31)], [None]
        )
        return (
            response_id,
            pick.choice(["geocode", "historical", "historical", "current"]),
            pick.choice(["Alba", "alba", "Großau", "Нова", ""]),
            pick.choice(
                [
                    "https://weather.example/timemachine",
                    "https://weather.example/TimeMachine",
                ]
            ),
            pick.mostly([200, 200, 200, 399, 401], [None, 400, 429, 503]),
            pick.mostly([pick.body()], [None, "<html>", "{}", "[{}]"]),
            target_date,
            fetched_at,
        )

    return pick.with_copies(
        [generate_response(response_id) for response_id in pick.ids(500)]
    )


def _generate_snapshot_files(pick):
    def generate_content(file_format):
        if file_format == "csv":
            return "date,ville\n2024-03-01,Alba\n"
        records = [
            pick.mostly(
                [{**pick.record(), "date": pick.date_text(), "lat": 1.5, "extra": [1]}],
                [{}, None, 7],
            )
            for _ in range(pick.randrange(8))
        ]
        return pick.mostly(
            [pick.damaged(json.dumps(records, indent=2))],
            ["", " \n", '{"ville": "Alba"}'],
        )

    def generate_file(file_id):
        source = pick.choice(["historical", "realtime"])
        file_format = pick.mostly(["json"], ["csv"])
        return (
            file_id,
            pick.randrange(3),
            source,
            pick.choice(RUN_DAYS),
            file_format,
            generate_content(file_format),
        )

    return [generate_file(file_id) for file_id in pick.ids(80)]


def _generate_raw_observations(pick):
    return [
        {
            **pick.record(),
            "record_id": record_id,
            "data_type": pick.choice(["historical", "realtime"]),
            "snapshot_date": pick.choice(RUN_DAYS),
            "obs_date": pick.date_text(),
        }
        for record_id in pick.ids(500)
    ]


def _generate_readings(pick, sample_value, count):
    return [
        (
            row_id,
            pick.choice(CITY_NAMES),
            pick.mostly(DAYS, [None]),
            *map(
                sample_value,
                (TEMPERATURES, HUMIDITIES, PRECIPITATION_VALUES, WIND_SPEEDS),
            ),
            pick.moment(RUN_DAYS),
        )
        for row_id in pick.ids(count)
    ]


def _generate_daily_feed(pick):
    rows = _generate_readings(pick, pick.measure, 900)
    redelivered_rows = [(row_id, *row[1:]) for row_id, row in enumerate(rows[:50])]
    return pick.with_copies(rows + redelivered_rows)


def _generate_hourly_series(pick):
    days = [*DAYS, date(2024, 1, 6), date(2024, 1, 7), date(2024, 10, 27)]
    rows = [
        (
            pick.randrange(4),
            pick.choice(CITY_NAMES),
            pick.mostly([pick.moment(days)], [None]),
            pick.measure(WIND_SPEEDS),
        )
        for _ in range(600)
    ]
    single_row_series = [
        (9, "One row", datetime(1969, 12, 31, 23), 4.0),
        (9, "No values", datetime(2024, 1, 1), nan),
    ]
    return pick.with_copies(rows) + single_row_series


def _generate_daily_series(pick):
    def generate_epoch():
        return pick.mostly(
            [1711852200, 1711854000, 1711897200],
            [None, 0, -1, 9223372036, 9223372037, -(2**63)],
        )

    def generate_report():
        temperatures = (pick.measure(TEMPERATURES) for _ in range(3))
        city = pick.choice([*CITY_NAMES, "Daily only"])
        day = pick.mostly(DAYS, [None])
        return (
            pick.randrange(4),
            city,
            day,
            *temperatures,
            generate_epoch(),
            generate_epoch(),
        )

    return pick.with_copies([generate_report() for _ in range(300)])


def _generate_monthly_climate(pick):
    rows = [
        (
            climate_id,
            pick.choice(CITY_NAMES),
            pick.mostly([2020, 2021, 2024], [None, 0, 1, 9999, 10000]),
            pick.mostly([1, 2, 3, 6, 7, 11, 12], [None, 0, 13, -1]),
            *map(
                pick.measure,
                (TEMPERATURES, PRECIPITATION_VALUES, WIND_SPEEDS, HUMIDITIES),
            ),
            pick.choice([None, 4, 5, 10, 14, 18, 20, 21, 22, 25, 26]),
        )
        for climate_id in pick.ids(400)
    ]
    tied_rows = [
        (n, name, 2020, month, 20.0, 0.1, 5.0, 50.0, 9)
        for n, (name, month) in enumerate(_TIED_CITY_MONTHS)
    ]
    return [*rows, *tied_rows, (99, "No months", 2020, 13, None, nan, None, None, None)]


_TIED_CITY_MONTHS = [("Twin a", 1), ("Twin a", 2), ("Twin B", 1), ("Twin B", 2)]


def _generate_dashboard_months(pick):
    return [
        (
            name,
            month,
            *map(
                pick.measure,
                (TEMPERATURES, PRECIPITATION_VALUES, WIND_SPEEDS, HUMIDITIES),
            ),
        )
        for name in dict.fromkeys(TRACKED_CITIES)
        for month in pick.sample(range(1, 14), pick.choice([1, 2, 5, 13]))
    ]


def _generate_profiles(pick):
    return [
        (
            profile_id,
            pick.choice(CITY_NAMES[:-1]),
            *(pick.choice([0.0, 0.0, 0.35, 1.0]) for _ in range(3)),
            *sorted(pick.choices([10, 15, 22, 28, 35], k=2)),
            pick.choices(CITY_NAMES, k=pick.randrange(6)),
        )
        for profile_id in pick.ids(100)
    ]


_DATASET_GENERATORS = {
    "cities": _generate_cities,
    "city_aliases": _generate_aliases,
    "api_responses": _generate_responses,
    "snapshot_files": _generate_snapshot_files,
    "raw_observations": _generate_raw_observations,
    "daily_feed": _generate_daily_feed,
    "feed_history": lambda pick: _generate_readings(pick, pick.choice, 120),
    "hourly_series": _generate_hourly_series,
    "daily_series": _generate_daily_series,
    "monthly_climate": _generate_monthly_climate,
    "dashboard_months": _generate_dashboard_months,
    "traveler_profiles": _generate_profiles,
}


def write_edge_case_datasets(output_dir: Path, seed: int = 7) -> None:
    """Write each dataset to a Parquet file in ``output_dir``."""
    for name in DATASET_SCHEMAS:
        pq.write_table(
            create_arrow_table(
                name, _DATASET_GENERATORS[name](RandomValueGenerator(f"{name} {seed}"))
            ),
            output_dir / f"{name}.parquet",
        )
