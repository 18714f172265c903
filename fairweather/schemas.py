"""Schemas for input datasets and stored tables, and mappings from file field names to internal column names."""

HISTORICAL, REALTIME = SOURCES = ("historical", "realtime")
KMH_PER_MS = 3.6

FEED_READING_SCHEMA = (
    "city string, obs_date date, temperature double, humidity double, precipitation double, "
    "wind_speed double, extracted_at timestamp_ntz"
)

# Temperatures are °C, humidity %, pressure hPa and precipitation mm. Wind is m/s in responses and
# snapshot records, and km/h everywhere else.
DATASET_SCHEMAS = {
    "cities": (
        "city_id bigint, city_name string, country string, latitude double, longitude double, "
        "timezone string, climate_zone string"
    ),
    "city_aliases": "alias_name string, city_name string",
    "api_responses": (
        "response_id bigint, request_kind string, query_city string, url string, status_code int, "
        "body string, target_date date, fetched_at timestamp_ntz"
    ),
    "snapshot_files": (
        "file_id bigint, collector_id bigint, data_type string, snapshot_date date, file_format string, "
        "file_text string"
    ),
    "raw_observations": (
        "record_id bigint, data_type string, snapshot_date date, ville string, pays string, obs_date string, "
        "heure string, temperature string, humidite string, pression string, vent_vitesse string, "
        "description string, lat double, lon double"
    ),
    "daily_feed": f"feed_id bigint, {FEED_READING_SCHEMA}",
    "feed_history": f"history_id bigint, {FEED_READING_SCHEMA}",
    "hourly_series": "station_id bigint, city string, obs_time timestamp_ntz, temperature_2m double",
    "daily_series": (
        "station_id bigint, city string, obs_date date, temperature_2m_min double, "
        "temperature_2m_max double, temperature_2m_mean double, sunrise bigint, sunset bigint"
    ),
    "monthly_climate": (
        "climate_id bigint, city string, obs_year int, obs_month int, temperature_avg double, "
        "precipitation_mm double, wind_speed_kmh double, humidity_percent double, sunny_days int"
    ),
    "dashboard_months": (
        "city_name string, obs_month int, temperature double, precipitation double, wind_speed double, "
        "humidity double"
    ),
    "traveler_profiles": (
        "profile_id bigint, selected_city string, temp_weight double, rain_weight double, "
        "wind_weight double, temp_low int, temp_high int, compared_cities array<string>"
    ),
}

# Files use French field names. These dicts map each file field to its internal column name.
RECORD_FIELDS = {
    "ville": "city",
    "pays": "country",
    "date": "date_text",
    "heure": "time_of_day",
    "temperature": "temperature",
    "humidite": "humidity",
    "pression": "pressure",
    "vent_vitesse": "wind_ms",
    "description": "description",
    "lat": "lat",
    "lon": "lon",
}
PUBLISHED_FIELDS = {
    **RECORD_FIELDS,
    "date": "obs_date",
    "mois": "obs_month",
    "annee": "obs_year",
    "score_meteo": "score",
    "temp_moyenne": "avg_temperature",
    "humidite_moyenne": "avg_humidity",
    "vent_moyen": "avg_wind_ms",
    "score_moyen": "avg_score",
    "nb_jours": "n_days",
}

HISTORY_SCHEMA = f"origin string, origin_id bigint, {FEED_READING_SCHEMA}, score int"
OBSERVATION_SCHEMA = (
    "city string, country string, obs_date date, temperature double, humidity double, pressure double, "
    "wind_ms double, obs_month int, obs_year int"
)
SCORED_OBSERVATION_SCHEMA = f"{OBSERVATION_SCHEMA}, score double"
MONTHLY_SCORE_SCHEMA = (
    "city string, obs_month int, avg_temperature double, avg_humidity double, avg_wind_ms double, "
    "avg_score double, n_days bigint"
)
