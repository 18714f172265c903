"""DuckDB reference SQL for the response queries."""

from fairweather.queries.shared_sql import API_CALLS, top_three_months, cleaned, number


def _extract_json_number(path: str) -> str:
    value = number(f"reply ->> '{path}'")
    return f"(CASE WHEN json_type(reply, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value} END)"


_GEOCODES = f"""(
    SELECT query_city, snapshot_date, response_id, reply ->> 'name' AS city,
        reply ->> '$.sys.country' AS country,
        {_extract_json_number("$.coord.lat")} AS lat, {_extract_json_number("$.coord.lon")} AS lon
    FROM {API_CALLS} WHERE outcome = 'ok' AND request_kind = 'geocode' AND (reply ->> 'coord') IS NOT NULL)"""

_DAILY_LOCATIONS = f"""(
    SELECT * EXCLUDE (response_id) FROM {_GEOCODES}
    QUALIFY row_number() OVER (PARTITION BY query_city, snapshot_date ORDER BY response_id DESC) = 1)"""

_HISTORICAL_RESPONSES = f"""(
    SELECT * FROM {API_CALLS}
    WHERE outcome = 'ok' AND request_kind = 'historical' AND json_array_length(reply, '$.data') > 0)"""

CALL_OUTCOMES = f"SELECT response_id, request_kind, query_city, status_code, outcome FROM {API_CALLS}"

CITY_LOCATIONS = f"""
    SELECT * EXCLUDE (snapshot_date) FROM {_GEOCODES}
    QUALIFY row_number() OVER (PARTITION BY query_city ORDER BY response_id DESC) = 1"""

BACKFILL_PLAN = f"""
    SELECT *, EXISTS (
        SELECT 1 FROM {_HISTORICAL_RESPONSES} p WHERE p.query_city = w.query_city AND p.target_date = w.target_date
    ) AS fetched
    FROM (
        SELECT query_city, snapshot_date AS run_date, days_back, snapshot_date - days_back AS target_date,
            lat, lon
        FROM (SELECT *, unnest(range(1, 31))::INT AS days_back FROM {_DAILY_LOCATIONS})) w"""

REALTIME_RECORDS = f"""
    SELECT response_id, snapshot_date, reply ->> 'name' AS city, reply ->> '$.sys.country' AS country,
        snapshot_date AS obs_date, strftime(fetched_at, '%H:%M:%S') AS time_of_day,
        {_extract_json_number("$.main.temp")} AS temperature, {_extract_json_number("$.main.humidity")} AS humidity,
        {_extract_json_number("$.main.pressure")} AS pressure, {_extract_json_number("$.wind.speed")} AS wind_ms,
        reply ->> '$.weather[0].description' AS description
    FROM {API_CALLS} WHERE outcome = 'ok' AND request_kind = 'current' AND city IS NOT NULL"""

HISTORICAL_RECORDS = f"""
    SELECT response_id, snapshot_date, city, country, target_date AS obs_date,
        (TIME '00:00:00' + to_seconds(floor({_extract_json_number("$.data[0].dt")}) % 86400))::VARCHAR AS time_of_day,
        {_extract_json_number("$.data[0].temp")} AS temperature, {_extract_json_number("$.data[0].humidity")} AS humidity,
        {_extract_json_number("$.data[0].pressure")} AS pressure, {_extract_json_number("$.data[0].wind_speed")} AS wind_ms,
        reply ->> '$.data[0].weather[0].description' AS description, lat, lon
    FROM {_HISTORICAL_RESPONSES} JOIN {_DAILY_LOCATIONS} USING (query_city, snapshot_date)
    WHERE snapshot_date - target_date BETWEEN 1 AND 30"""

_ALL_RECORDS = f"""(
    SELECT 'realtime' AS data_type, * FROM ({REALTIME_RECORDS})
    UNION ALL BY NAME SELECT 'historical' AS data_type, * FROM ({HISTORICAL_RECORDS}))"""

BEST_MONTHS = top_three_months(cleaned(_ALL_RECORDS, arrival="response_id"))

CACHED_RESPONSES = f"""
    SELECT response_id, request_kind, query_city, asked_for AS target_date, fetched_at, body,
        count(*) OVER request AS n_calls, count(*) OVER (request ORDER BY response_id DESC) - 1 AS n_saved
    FROM (
        SELECT *, CASE request_kind WHEN 'historical' THEN target_date END AS asked_for,
            outcome = 'ok' AND CASE request_kind WHEN 'geocode' THEN (reply ->> 'coord') IS NOT NULL
                ELSE json_array_length(reply, '$.data') > 0 END AS is_good
        FROM {API_CALLS})
    WHERE request_kind = 'geocode' OR asked_for IS NOT NULL
    WINDOW request AS (PARTITION BY request_kind, query_city, asked_for)
    QUALIFY response_id = min(response_id) FILTER (is_good) OVER request"""
