"""Parse raw weather API responses into locations and observation records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    try_variant_get,
    when,
)

from fairweather.functions.dates import from_epoch, time_of_day
from fairweather.functions.documents import (
    with_pushdown_barrier,
    get_json_number,
    get_json_string,
    parse_json_object,
)
from fairweather.operators.dedup import keep_last_per_key
from fairweather.operators.joins import lookup

LOOKBACK_DAYS = 30
OK = "ok"
SUBSCRIPTION_REQUIRED = "subscription_required"
ERROR = "error"

# Columns that identify a request with a cacheable response.
REQUEST_KEY = ("request_kind", "query_city", "target_date")

# Fields read from the bodies of geocode, current, historical and error responses.
_BODY_SCHEMA = """struct<
    name: string,
    coord: struct<lat: double, lon: double>,
    sys: struct<country: string>,
    main: struct<temp: double, humidity: double, pressure: double>,
    wind: struct<speed: double>,
    weather: array<struct<description: string>>,
    data: array<struct<
        dt: double, temp: double, humidity: double, pressure: double, wind_speed: double,
        weather: array<struct<description: string>>
    >>,
    message: string
>"""


def _extract_string(field: str) -> Column:
    return get_json_string(col("reply"), f"$.{field}")


def _extract_number(field: str) -> Column:
    return get_json_number(col("reply"), f"$.{field}")


def _with_outcome(responses: DataFrame) -> DataFrame:
    status = col("status_code")
    needs_subscription = (
        (status == 401)
        & col("url").contains("timemachine")
        & _extract_string("message").rlike("(?i)subscription")
    )
    is_success = (status < 400) & col("reply").isNotNull()
    parsed = responses.withColumn(
        "reply", with_pushdown_barrier(parse_json_object(col("body"), _BODY_SCHEMA))
    )
    return parsed.withColumn(
        "outcome",
        when(needs_subscription, SUBSCRIPTION_REQUIRED)
        .when(is_success, OK)
        .otherwise(ERROR),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` once into the VARIANT ``reply``, and add the call's ``outcome`` and ``snapshot_date``.

    A call is ``ok`` if its status is below 400 and its body is a complete JSON object. A historical request
    rejected for lack of a paid plan is ``subscription_required``. Any other call is an ``error``.
    Functions in this module that take ``parsed_responses`` expect this DataFrame.
    """
    return (
        _with_outcome(responses)
        .withColumn("snapshot_date", col("fetched_at").cast("date"))
        .drop("body", "url")
    )


def _is_successful_response(request_kind: str) -> Column:
    return (col("request_kind") == request_kind) & (col("outcome") == OK)


def _is_geocode_result() -> Column:
    return _is_successful_response("geocode") & _extract_string("coord").isNotNull()


def _is_historical_result() -> Column:
    return (
        _is_successful_response("historical")
        & try_variant_get("reply", "$.data[0]", "variant").isNotNull()
    )


def normalize_requests(df: DataFrame) -> DataFrame:
    """Set ``target_date`` to null for non-historical requests, where it does not apply."""
    return df.withColumn(
        "target_date", when(col("request_kind") == "historical", col("target_date"))
    )


def get_cacheable_calls(responses: DataFrame) -> DataFrame:
    """Return the geocode and historical calls, each with its ``body`` and an ``is_good`` flag for usable results."""
    cacheable = normalize_requests(responses).filter(
        (col("request_kind") == "geocode") | col("target_date").isNotNull()
    )
    is_good = (_is_geocode_result() | _is_historical_result()).alias("is_good")
    return _with_outcome(cacheable).select(
        "response_id", *REQUEST_KEY, "fetched_at", "body", is_good
    )


def calls(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per call with its outcome, deduplicating responses that were ingested more than once."""
    return parsed_responses.select(
        "response_id",
        "request_kind",
        "query_city",
        "status_code",
        "outcome",
        "snapshot_date",
    ).distinct()


def service_health(distinct_calls: DataFrame) -> DataFrame:
    """Count successful, subscription-required, failed and rate-limited calls per day and request kind."""
    outcome = col("outcome")
    return distinct_calls.groupBy(
        col("snapshot_date").alias("fetch_date"), "request_kind"
    ).agg(
        count("*").alias("n_calls"),
        count_if(outcome == OK).alias("n_ok"),
        count_if(outcome == SUBSCRIPTION_REQUIRED).alias("n_subscription"),
        count_if(outcome == ERROR).alias("n_error"),
        count_if(col("status_code") == 429).alias("n_rate_limited"),
    )


def extract_locations(parsed_responses: DataFrame, per_day: bool = False) -> DataFrame:
    """Return each requested city's location from its latest successful geocode call, overall or per day."""
    locations = parsed_responses.filter(_is_geocode_result()).select(
        "query_city",
        "snapshot_date",
        "response_id",
        _extract_string("name").alias("city"),
        _extract_string("sys.country").alias("country"),
        _extract_number("coord.lat").alias("lat"),
        _extract_number("coord.lon").alias("lon"),
    )
    key = ["query_city", "snapshot_date"] if per_day else ["query_city"]
    return keep_last_per_key(locations, key, ["response_id"])


def extract_realtime_records(parsed_responses: DataFrame) -> DataFrame:
    """Return one record per successful current-weather call, using its fetch time and the API's city name."""
    return (
        parsed_responses.filter(
            _is_successful_response("current") & _extract_string("name").isNotNull()
        )
        .select(
            "response_id",
            "snapshot_date",
            _extract_string("name").alias("city"),
            _extract_string("sys.country").alias("country"),
            col("snapshot_date").alias("obs_date"),
            time_of_day(col("fetched_at")).alias("time_of_day"),
            _extract_number("main.temp").alias("temperature"),
            _extract_number("main.humidity").alias("humidity"),
            _extract_number("main.pressure").alias("pressure"),
            _extract_number("wind.speed").alias("wind_ms"),
            _extract_string("weather[0].description").alias("description"),
        )
        .distinct()
    )


def extract_historical_records(
    parsed_responses: DataFrame, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one record per successful historical call targeting 1 to ``days_back`` days before its fetch date.

    Measures come from the first entry of the response. Name, country and coordinates come from the geocode
    call of the same day; a city that was not geocoded that day produces no records.
    """
    observation_columns = {
        "obs_date": col("target_date"),
        "time_of_day": time_of_day(from_epoch(_extract_number("data[0].dt"))),
        "temperature": _extract_number("data[0].temp"),
        "humidity": _extract_number("data[0].humidity"),
        "pressure": _extract_number("data[0].pressure"),
        "wind_ms": _extract_number("data[0].wind_speed"),
        "description": _extract_string("data[0].weather[0].description"),
    }
    historical_records = (
        parsed_responses.filter(
            _is_historical_result()
            & datediff("snapshot_date", "target_date").between(1, days_back)
        )
        .withColumns(observation_columns)
        .select("response_id", "query_city", "snapshot_date", *observation_columns)
        .distinct()
    )
    locations = extract_locations(parsed_responses, per_day=True).drop("response_id")
    return lookup(
        historical_records, locations, ["query_city", "snapshot_date"]
    ).select(
        "response_id",
        "snapshot_date",
        "city",
        "country",
        *observation_columns,
        "lat",
        "lon",
    )


def backfill_plan(
    parsed_responses: DataFrame, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """List the dates to backfill for each city on each day it was geocoded, flagging those already fetched."""
    offsets = lit(list(range(1, days_back + 1))).cast("array<int>")
    planned_requests = (
        extract_locations(parsed_responses, per_day=True)
        .withColumnRenamed("snapshot_date", "run_date")
        .withColumn("days_back", explode(offsets))
        .withColumn("target_date", date_sub("run_date", col("days_back")))
    )
    fetched = parsed_responses.filter(_is_historical_result()).select(
        "query_city", "target_date", lit(True).alias("fetched")
    )
    return planned_requests.join(
        fetched.distinct(), ["query_city", "target_date"], "left"
    ).select(
        "query_city",
        "run_date",
        "days_back",
        "target_date",
        "lat",
        "lon",
        col("fetched").isNotNull().alias("fetched"),
    )
