"""Factories for synthetic input rows used in tests. Measurements default to ideal weather."""

import json
from datetime import date, datetime, time, timedelta

IDEAL_DAY = {
    "temperature": 25.0,
    "humidity": 50.0,
    "precipitation": 0.0,
    "wind_speed": 5.0,
}
BAD_WEATHER_DAY = {
    "temperature": 2.0,
    "humidity": 95.0,
    "precipitation": 20.0,
    "wind_speed": 60.0,
}


def make_reading(
    row_id: int, city: str | None, day: date | None, **measurements: float | None
) -> dict:
    """Build a ``daily_feed`` or ``feed_history`` row."""
    ids = {"feed_id": row_id, "history_id": row_id}
    extracted_at = datetime(2025, 1, 1) + timedelta(seconds=row_id)
    return {
        **ids,
        "city": city,
        "obs_date": day,
        **IDEAL_DAY,
        **measurements,
        "extracted_at": extracted_at,
    }


def record(
    record_id: int,
    city: str,
    day: date,
    source: str,
    snapshot_date: date,
    temperature: str | None,
) -> dict:
    """Build a raw observation row."""
    metadata = {
        "record_id": record_id,
        "data_type": source,
        "snapshot_date": snapshot_date,
    }
    measurements = {"temperature": temperature, "humidite": "50", "vent_vitesse": "0"}
    return {**metadata, "ville": city, "obs_date": day.isoformat(), **measurements}


def make_response(
    response_id: int, kind: str, city: str, day: date, body: dict, **columns: object
) -> dict:
    """Build a raw API response row fetched on ``day``."""
    return {
        "response_id": response_id,
        "request_kind": kind,
        "query_city": city,
        "url": f"https://weather.example/{'timemachine' if kind == 'historical' else 'weather'}",
        "status_code": 200,
        "body": json.dumps(body),
        "fetched_at": datetime.combine(day, time(6)),
        **columns,
    }


def make_current_response(
    response_id: int,
    city: str,
    day: date,
    temperature: float | None = 22.5,
    **main_fields: float,
) -> dict:
    """Build a successful current-weather response."""
    body = {
        "name": city,
        "main": {"temp": temperature, "humidity": 50, **main_fields},
        "wind": {"speed": 0},
    }
    return make_response(response_id, "current", city, day, body)


def make_geocode_response(response_id: int, city: str, day: date) -> dict:
    """Build a successful geocoding response."""
    body = {"name": city, "coord": {"lat": 1.5, "lon": 2.5}, "sys": {"country": "XA"}}
    return make_response(response_id, "geocode", city, day, body)


def make_historical_response(
    response_id: int, city: str, day: date, days_back: int, temperature: float = 22.5
) -> dict:
    """Build a successful historical-weather response for ``days_back`` days before ``day``."""
    body = {
        "data": [{"dt": 43200, "temp": temperature, "humidity": 50, "wind_speed": 0}]
    }
    return make_response(
        response_id,
        "historical",
        city,
        day,
        body,
        target_date=day - timedelta(days=days_back),
    )


def make_unauthorized_response(response_id: int, city: str, day: date) -> dict:
    """Build a 401 response to a historical request that requires a paid subscription."""
    return make_response(
        response_id,
        "historical",
        city,
        day,
        {"message": "Subscription needed"},
        status_code=401,
    )
