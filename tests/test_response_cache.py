from datetime import date

import pytest

from fairweather.plans.response_cache import REQUEST_SCHEMA, ResponseCache
from tests.rows import (
    make_current_response,
    make_geocode_response,
    make_historical_response,
    make_response,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    corrupt_files,
    read_file_contents,
)

MAY = date(2025, 5, 31)
JUNE = date(2025, 6, 30)
JULY = date(2025, 7, 1)
RESPONSES = [
    make_geocode_response(1, "Alba", JULY) | {"status_code": 500},
    make_geocode_response(2, "Alba", JULY) | {"target_date": MAY},
    make_historical_response(3, "Alba", JULY, days_back=1),
    make_historical_response(4, "Alba", JULY, days_back=31),
    make_geocode_response(5, "Alba", JULY),
    make_historical_response(6, "Alba", JULY, days_back=1, temperature=0)
    | {"body": '{"data": [{"temp": 0'},
    make_historical_response(7, "Alba", JULY, days_back=1, temperature=0),
    make_current_response(8, "Alba", JULY),
    make_response(9, "geocode", "Bel", JULY, {"coord": None}),
    make_response(10, "historical", "Bel", JULY, {"data": []}, target_date=JUNE),
    make_historical_response(11, "Bel", JULY, days_back=1) | {"target_date": None},
]
EXPECTED_SAVINGS = [(2, None, 3, 1), (3, JUNE, 3, 2), (4, MAY, 1, 0)]


@pytest.fixture
def cache(spark, tmp_path):
    return ResponseCache(spark, str(tmp_path))


def savings(cache):
    return cache.savings().select("response_id", "target_date", "n_calls", "n_saved")


@pytest.mark.parametrize(
    "batches", [[RESPONSES[:4], RESPONSES[3:] * 2], [RESPONSES[4:], RESPONSES[:4]]]
)
def test_keeps_first_valid_response_regardless_of_batching(spark, cache, batches):
    for batch in batches:
        cache.load(create_df(spark, "api_responses", batch))
    assert_rows_equal(savings(cache), EXPECTED_SAVINGS)


def test_load_is_retryable_and_idempotent(spark, cache, tmp_path, monkeypatch):
    responses_df = create_df(spark, "api_responses", RESPONSES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ResponseCache, "_keep", lambda *_: 1 / 0)
        cache.load(responses_df)
    cache.load(responses_df)
    assert_rows_equal(savings(cache), EXPECTED_SAVINGS)
    files_before = read_file_contents(tmp_path)
    cache.load(responses_df)
    assert read_file_contents(tmp_path) == files_before


def test_lookup_prunes_month_partitions_and_splits_hits_from_misses(
    spark, cache, tmp_path
):
    cache.load(create_df(spark, "api_responses", RESPONSES))
    corrupt_files(tmp_path.glob("entries/period=2025-05/part-*"))
    cached = [
        ("geocode", "Alba", JULY),
        ("geocode", "Alba", None),
        ("historical", "Alba", JUNE),
    ]
    uncached = [
        ("current", "Alba", None),
        ("geocode", "alba", None),
        ("historical", "Bel", JUNE),
    ]
    hits_df, misses_df = cache.answer(
        create_df(spark, REQUEST_SCHEMA, cached + uncached * 2)
    )
    assert_rows_equal(
        hits_df.select("response_id", "body"),
        [(n, RESPONSES[n - 1]["body"]) for n in (2, 3)],
    )
    assert_rows_equal(misses_df, uncached)
