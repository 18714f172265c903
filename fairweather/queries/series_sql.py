"""DuckDB reference SQL for the time series queries."""

from fairweather.queries.shared_sql import (
    BOX_PLOT_AGGREGATES,
    with_iqr_fences,
    nan_to_null,
    season,
)


def _build_calendar_columns(time_col: str) -> str:
    return f"""year({time_col})::INT AS obs_year, month({time_col})::INT AS obs_month,
        strftime({time_col}, '%b') AS month_name, (isodow({time_col}) - 1)::INT AS day_of_week,
        dayname({time_col}) AS day_name"""


def _epoch_to_timestamp(seconds: str) -> str:
    return f"CASE WHEN {seconds} BETWEEN -9223372036 AND 9223372036 THEN epoch_ms({seconds} * 1000) END"


HOURLY_FEATURES = f"""
    SELECT station_id, city, obs_time, {nan_to_null("temperature_2m")} AS temperature, {_build_calendar_columns("obs_time")},
        hour(obs_time)::INT AS hour_of_day, {season("obs_month")} AS season,
        strftime(obs_time, '%Y%m%d_%H%M%S') AS stamp, floor(epoch(obs_time))::BIGINT AS epoch_seconds
    FROM hourly_series WHERE obs_time IS NOT NULL"""

_TEMPERATURE_VALUES = f"(SELECT *, temperature AS v FROM ({HOURLY_FEATURES}) WHERE temperature IS NOT NULL)"

_DAILY_REPORTS = f"""(
    SELECT station_id, city, obs_date, {_epoch_to_timestamp("sunrise")} AS sunrise_time,
        {_epoch_to_timestamp("sunset")} AS sunset_time, (epoch(sunset_time) - epoch(sunrise_time)) / 3600 AS day_length,
        {nan_to_null("temperature_2m_max - temperature_2m_min")} AS amplitude, {_build_calendar_columns("obs_date")},
        {season("obs_month")} AS season, {nan_to_null("temperature_2m_mean")} AS temperature
    FROM daily_series WHERE obs_date IS NOT NULL)"""

DAILY_FEATURES = f"SELECT * EXCLUDE (temperature) FROM {_DAILY_REPORTS}"

MONTHLY_TEMPERATURE_STATS = f"""
    SELECT city, obs_year, obs_month, month_name, count(temperature) AS n_values,
        avg(temperature) AS mean_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
        stddev_samp(temperature) AS std_temp
    FROM ({HOURLY_FEATURES}) WHERE city IS NOT NULL GROUP BY ALL"""

DIURNAL_PROFILE = f"""
    SELECT city, hour_of_day, count(temperature) AS n_values, avg(temperature) AS mean_temp,
        stddev_samp(temperature) AS std_temp, mean_temp - std_temp AS band_low,
        mean_temp + std_temp AS band_high
    FROM ({HOURLY_FEATURES}) WHERE city IS NOT NULL GROUP BY city, hour_of_day"""

SEASONAL_MEANS = f"""
    SELECT city, season, count(*) AS n_rows, avg(temperature) AS mean_temp, avg(amplitude) AS mean_amplitude,
        avg(day_length) AS mean_day_length
    FROM {_DAILY_REPORTS} WHERE city IS NOT NULL GROUP BY ALL"""

SEASONAL_BOXES = f"""
    SELECT season, list_position(['Printemps', 'Été', 'Automne', 'Hiver'], season) AS season_order,
        {BOX_PLOT_AGGREGATES}
    FROM {with_iqr_fences(_TEMPERATURE_VALUES, "season")} GROUP BY season, q1, median, q3"""

TEMPERATURE_OUTLIERS = f"""
    SELECT station_id, city, obs_time, season, temperature, fence_low, fence_high, side
    FROM {with_iqr_fences(_TEMPERATURE_VALUES, "city, season")} WHERE side IS NOT NULL"""

STATION_OUTAGES = f"""
    SELECT station_id, date_trunc('hour', obs_time) + INTERVAL 1 HOUR AS first_missing,
        date_trunc('hour', next_time) - INTERVAL 1 HOUR AS last_missing,
        date_diff('hour', first_missing, last_missing) + 1 AS n_hours
    FROM (SELECT *, lead(obs_time) OVER (PARTITION BY station_id ORDER BY obs_time) AS next_time FROM {_TEMPERATURE_VALUES})
    WHERE n_hours > 0"""

FIRST_WEEK = f"""
    SELECT city, station_id, min(obs_time) OVER (PARTITION BY city) AS start_time, obs_time, temperature
    FROM ({HOURLY_FEATURES}) WHERE city IS NOT NULL QUALIFY obs_time <= start_time + INTERVAL 168 HOUR"""

AMPLITUDE_BY_DAYLIGHT = f"""
    SELECT season, floor(day_length)::INT AS daylight_hours, count(*) AS n_rows,
        avg(amplitude) AS mean_amplitude, min(amplitude) AS min_amplitude, max(amplitude) AS max_amplitude
    FROM {_DAILY_REPORTS} WHERE day_length IS NOT NULL AND amplitude IS NOT NULL GROUP BY ALL"""
