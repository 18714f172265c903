import json
from datetime import date, datetime
from math import inf, nan

import pytest

from fairweather.sources.files import (
    publish,
    read_csv,
    read_published,
    write_csv,
    write_keyed_json,
)
from tests.support import assert_rows_equal, create_df, read_json_lines, read_part_lines

SCHEMA = "city string, obs_date date, temperature double"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " outer ",
        "a,b",
        'a"b',
        'a\\"b',
        "two\nlines",
        "a\r\nb",
        "#first",
        '""',
        "Écluse",
    ]
    numbers = [0.1 + 0.2, nan, inf, -1e-300, None]
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [(text, number, timestamp) for text in texts for number in numbers]
    schema = "text string, number double, moment timestamp_ntz"
    assert_rows_equal(
        write_csv(create_df(spark, schema, rows), f"{tmp_path}/out"), rows
    )
    assert_rows_equal(read_csv(spark, f"{tmp_path}/out", schema, multiline=True), rows)


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "in.csv").write_text("temperature,unknown,ville\n19.5,x,Alba\n")
    df = read_csv(spark, f"{tmp_path}/in.csv", SCHEMA, {"ville": "city"})
    assert df.columns == ["city", "temperature"]
    assert_rows_equal(df, [("Alba", 19.5)])


def test_read_csv_rejects_missing_empty_and_malformed_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, f"{tmp_path}/missing.csv", SCHEMA)
    (tmp_path / "blank.csv").write_text("")
    with pytest.raises(ValueError, match="empty"):
        read_csv(spark, f"{tmp_path}/blank.csv", SCHEMA)
    (tmp_path / "words.csv").write_text("city,temperature\nAlba,warm\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, f"{tmp_path}/words.csv", SCHEMA).collect()


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("humidity,temperature\n50,20\n")
    (tmp_path / "b.csv").write_text("temperature,humidity\n20,50\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "temperature double, humidity double").collect()


def test_publish_writes_french_column_names_explicit_nulls_and_epoch_dates(
    spark, tmp_path
):
    assert publish(
        create_df(spark, SCHEMA, [("Écluse", date(2025, 7, 18), None)]),
        f"{tmp_path}/out",
    )
    assert read_part_lines(tmp_path / "out.csv") == [
        "ville,date,temperature",
        "Écluse,2025-07-18,",
    ]
    assert read_json_lines(tmp_path / "out.json") == [
        {"ville": "Écluse", "date": 1752796800000, "temperature": None}
    ]
    with pytest.raises(ValueError, match="humidity"):
        read_published(spark, f"{tmp_path}/out", f"{SCHEMA}, humidity double")


def test_publish_overwrites_unless_input_is_empty(spark, tmp_path):
    base_path = f"{tmp_path}/out"
    new_rows = [("Bel", date(2025, 1, 2), 2.0)]
    publish(create_df(spark, SCHEMA, [("Alba", date(2025, 1, 1), 1.0)]), base_path)
    publish(create_df(spark, SCHEMA, new_rows), base_path)
    assert not publish(create_df(spark, SCHEMA, []), base_path)
    assert_rows_equal(read_published(spark, base_path, SCHEMA), new_rows)


@pytest.mark.parametrize("n_keys", [0, 1, 120_000])
def test_write_keyed_json_writes_single_object_at_any_size(
    spark, as_if_large, tmp_path, n_keys
):
    (tmp_path / "out.json").write_text("left by an earlier run")
    df = spark.range(n_keys).selectExpr(
        """'{"é"}\n' || id AS city""", "id AS n", "double(NULL) AS gap"
    )
    write_keyed_json(df, "city", f"{tmp_path}/out.json")
    entries = json.loads((tmp_path / "out.json").read_bytes(), object_pairs_hook=list)
    assert entries == sorted(
        (f'{{"é"}}\n{n}', [("n", n), ("gap", None)]) for n in range(n_keys)
    )
