import csv
import io
import json
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from fairweather.days import Days
from fairweather.functions import dates
from fairweather.functions.documents import (
    csv_fields,
    split_csv_records,
    parse_json,
    parse_json_records,
    parse_json_object,
)
from fairweather.functions.numeric import Bounds, finite, parse_number, round_half_even
from tests.support import evaluate_column_function

# 02:30 on this date falls in the DST gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 2, 30, 5, 999999)


@pytest.mark.parametrize(
    ("function", "data_type", "cases"),
    [
        (
            parse_number,
            "string",
            {"2.5": 2.5, " -7 ": -7, "+.5": 0.5, "1e3": 1000, "4.": 4},
        ),
        (
            parse_number,
            "string",
            dict.fromkeys(
                [None, "", "x", "NaN", "inf", "1e999", "12,5", "3f", "0x1p3"]
            ),
        ),
        (
            finite,
            "double",
            {1e308: 1e308, -2.5: -2.5, inf: None, -inf: None, nan: None},
        ),
        (
            Bounds(low=0).contains,
            "double",
            {0: True, -0.1: False, inf: True, nan: False, None: None},
        ),
        (
            Bounds(30, 90).clamp,
            "double",
            {29: 30, 30.5: 30.5, 91: 90, nan: None, None: None},
        ),
        (
            dates.parse_date,
            "string",
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
        ),
        (
            dates.parse_date,
            "string",
            dict.fromkeys([None, "", "0000-01-01", "2024-02-09\n", "17/06/2024"]),
        ),
        (
            dates.month_name,
            "int",
            {1: "January", 12: "December", 0: None, 13: None, -(2**31): None},
        ),
        (
            dates.season,
            "int",
            {
                2: "Hiver",
                3: "Printemps",
                5: "Printemps",
                6: "Été",
                9: "Automne",
                12: "Hiver",
            },
        ),
        (
            dates.day_name,
            "date",
            {date(2022, 2, 16): "Wednesday", date(2024, 3, 31): "Sunday"},
        ),
        (dates.date_key, "date", {date(2024, 3, 1): 20240301}),
        (dates.date_to_millis, "date", {date(2025, 7, 18): 1752796800000}),
        (
            dates.from_epoch,
            "bigint",
            {0: datetime(1970, 1, 1), 1711852205: datetime(2024, 3, 31, 2, 30, 5)},
        ),
        (dates.from_epoch, "bigint", {9223372037: None, -(2**63): None}),
        (
            dates.to_epoch,
            "timestamp_ntz",
            {DST_GAP_TIMESTAMP: 1711852205, datetime(1969, 12, 31, 23, 59, 59, 5): -1},
        ),
        (dates.to_epoch_micros, "timestamp_ntz", {DST_GAP_TIMESTAMP: 1711852205999999}),
        (
            dates.time_of_day,
            "timestamp_ntz",
            {DST_GAP_TIMESTAMP: "02:30:05", datetime(2024, 1, 1): "00:00:00"},
        ),
        (dates.compact_stamp, "timestamp_ntz", {DST_GAP_TIMESTAMP: "20240331_023005"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_scalar_functions_return_expected_values(spark, function, data_type, cases):
    assert evaluate_column_function(
        spark, function, f"value {data_type}", cases
    ) == list(cases.values())


def test_day_length_preserves_sign_and_rejects_milliseconds(spark):
    pairs = [
        (1645747468, 1646942774),
        (1649964621, 1648273117),
        (1645747468000, 1645747468),
    ]
    lengths = evaluate_column_function(
        spark, dates.day_length, "sunrise bigint, sunset bigint", pairs
    )
    assert lengths == pytest.approx([332.029, -469.862, None], abs=1e-3)


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_round_half_even_matches_decimal_despite_floating_point_error(spark, decimals):
    exact = [Decimal(number) / 200 for number in range(-1000, 1000)]
    noisy = [float(value) + noise for value in exact for noise in (-1e-12, 0, 1e-12)]
    step = Decimal(10) ** -decimals
    expected = [
        float(value.quantize(step, ROUND_HALF_EVEN))
        for value in exact
        for _ in range(3)
    ]
    assert (
        evaluate_column_function(
            spark, lambda value: round_half_even(value, decimals), "value double", noisy
        )
        == expected
    )


def test_date_range_is_inclusive_and_rejects_reversed_bounds(spark):
    week = Days(date(2024, 1, 2), date(2024, 1, 8))
    days = [date(2024, 1, day) for day in (1, 2, 8, 9)]
    assert evaluate_column_function(spark, week.contains, "day date", days) == [
        False,
        True,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="lies after"):
        Days(week.last, week.first)


@pytest.mark.parametrize(
    ("wrap", "data_type"),
    [
        (lambda record: record, "struct<data: array<struct<t: double>>>"),
        (lambda record: [record], "array<string>"),
    ],
)
def test_parse_json_returns_null_for_truncated_input_or_trailing_content(
    spark, wrap, data_type
):
    text = json.dumps(
        wrap(
            {
                "data": [{"t": -14.5e-7, "ok": True, "name": 'é "q"'}, {"t": None}],
                "end": 0,
            }
        )
    )
    texts = [text[:length] for length in range(len(text))] + [
        f"{text}x",
        text * 2,
        f" {text}\n",
    ]
    parsed = evaluate_column_function(
        spark,
        lambda column: parse_json(column, data_type).isNotNull(),
        "text string",
        texts,
    )
    assert parsed == [False] * (len(texts) - 1) + [True]


def test_parse_json_object_accepts_only_single_complete_object(spark):
    text = json.dumps(
        {
            "data": [{"t": -14.5e-7, "ok": True, "name": 'é "q"}'}, {"t": None}],
            "end": {},
        }
    )
    malformed = [text[:length] for length in range(len(text))] + [
        text * 2,
        f"{text},{text}",
        f'{text},""]{text}',
    ]
    texts = [
        *malformed,
        f"[{text}]",
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1,}',
        "null",
        None,
        f" {text}\n",
        "{}",
    ]
    parsed = evaluate_column_function(
        spark,
        lambda column: parse_json_object(column, "struct<a: int>").isNotNull(),
        "text string",
        texts,
    )
    assert parsed == [False] * (len(texts) - 2) + [True] * 2


def test_parse_json_nulls_only_fields_with_type_mismatch(spark):
    texts = [
        '{"a": "12.5", "b": 3}',
        '{"a": {"b": 1}, "b": 3}',
        "[{}]",
        "null",
        "{'a': 1}",
    ]
    parsed = evaluate_column_function(
        spark,
        lambda text: parse_json(text, "struct<a: double, b: double>"),
        "t string",
        texts,
    )
    assert parsed == [(None, 3), (None, 3), None, None, None]


def test_parse_json_rejects_injection_into_wrapper_object(spark):
    texts = [
        '{"name":"A"},"x":1',
        '{"name":"A"},"seal":0} junk',
        '{"name":"A"},"document":{"name":"B"}',
        "{}}",
        None,
    ]
    parsed = evaluate_column_function(
        spark, lambda text: parse_json(text, "struct<name: string>"), "t string", texts
    )
    assert parsed == [None] * len(texts)


@pytest.mark.parametrize(
    "days",
    [
        Days(),
        Days.only(date(2024, 7, 9)),
        Days(date(2023, 11, 28), date(2025, 2, 3)),
        Days(last=date(2024, 1, 1)),
    ],
)
def test_stamp_prefixes_match_only_dates_in_range(days):
    prefixes = tuple(days.stamp_prefixes())
    candidate_dates = map(
        date.fromordinal,
        range(date(2023, 1, 1).toordinal(), date(2026, 1, 1).toordinal()),
    )
    assert all(
        f"{day:%Y%m%d}".startswith(prefixes) == (day in days) for day in candidate_dates
    )
    assert len(prefixes) < 100


def test_parse_json_records_preserves_positions_of_non_object_elements(spark):
    texts = ['[7, {"a": "x"}, null]', '{"a": "x"}']
    parsed = evaluate_column_function(
        spark,
        lambda text: parse_json_records(text, "struct<a: string>")["a"],
        "t string",
        texts,
    )
    assert parsed == [[None, "x", None], None]


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('aé ,"\n\r\\', max_size=5), min_size=2, max_size=5),
        min_size=5,
        max_size=30,
    )
)
def test_csv_parsing_round_trips_stdlib_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = evaluate_column_function(
        spark,
        lambda text: transform(split_csv_records(text), csv_fields),
        "t string",
        [buffer.getvalue()],
    )
    assert parsed == [[[field or None for field in record] for record in records]]


def test_csv_parsing_handles_bom_blank_lines_unescaped_quotes_and_long_fields(spark):
    long_field = 'a""' * 50_000
    text = f'{chr(0xFEFF)}a,b\n\n  \n5" snow,x\r\n"{long_field}",\nlast'
    parsed = evaluate_column_function(
        spark,
        lambda column: transform(split_csv_records(column), csv_fields),
        "text string",
        [text],
    )
    assert parsed == [[["a", "b"], ['5" snow', "x"], ['a"' * 50_000, None], ["last"]]]
