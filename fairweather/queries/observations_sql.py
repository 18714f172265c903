"""DuckDB reference SQL for the observation queries."""

from fairweather.queries.shared_sql import (
    MONTHLY_MEANS,
    TRACKED_CITIES,
    TYPED_RECORDS,
    top_three_months,
    cleaned,
    impute_missing_measures,
    round_half_even,
    winners,
)

_MEASURES = "temperature, humidity, pressure, wind_ms"

_ALIAS_MAPPING = f"""(
    SELECT alias_name, min(city_name) AS suggested_city FROM city_aliases
    WHERE city_name IN {TRACKED_CITIES} GROUP BY alias_name)"""

_ALIAS_RESOLVED_RECORDS = f"""(
    SELECT r.* REPLACE (CASE WHEN r.city IN {TRACKED_CITIES} THEN r.city ELSE suggested_city END AS city),
        r.city AS spelling
    FROM {TYPED_RECORDS} r LEFT JOIN {_ALIAS_MAPPING} ON r.city = alias_name)"""

BEST_MONTHS = top_three_months(cleaned(TYPED_RECORDS))

DATED_RECORDS = f"""
    SELECT record_id, (data_type = 'realtime')::INT AS source_rank, city, country, obs_date, {_MEASURES},
        month(obs_date)::INT AS obs_month, year(obs_date)::INT AS obs_year
    FROM {TYPED_RECORDS} WHERE obs_date IS NOT NULL"""

LAST_VERSIONS = f"""
    SELECT city, obs_date, record_id, data_type, country, {_MEASURES}, n_versions
    FROM {winners(TYPED_RECORDS)}"""

FILLED_DAYS = f"""
    SELECT city, obs_date, record_id, {_MEASURES}, n_filled
    FROM {impute_missing_measures(winners(TYPED_RECORDS))} WHERE city IS NOT NULL"""

COMFORT_SCORES = f"""
    SELECT record_id, city, 100 - 4 * abs(temperature - 22.5) AS temp_part,
        100 - 2 * abs(humidity - 50) AS humidity_part,
        greatest(0, coalesce(100 - 10 * wind_ms, 0)) AS wind_part,
        CASE WHEN temperature IS NULL OR humidity IS NULL THEN 100
             ELSE greatest(0, least(100, 0.4e0 * temp_part + 0.2e0 * humidity_part + 0.2e0 * wind_part))
        END AS score,
        CASE WHEN temperature + humidity + wind_ms IS NOT NULL THEN score END AS strict_score
    FROM {TYPED_RECORDS}"""

UNLISTED_CITIES = f"""
    SELECT city, count(*) AS n_rows, count(*) FILTER (data_type = 'realtime') AS n_realtime,
        max(snapshot_date) AS last_seen, suggested_city
    FROM {TYPED_RECORDS} LEFT JOIN {_ALIAS_MAPPING} ON city = alias_name
    WHERE city IS NOT NULL AND city NOT IN {TRACKED_CITIES} GROUP BY city, suggested_city"""

PROPOSED_ALIASES = f"""
    SELECT city AS alias_name, min(city_name) AS city_name, count(DISTINCT city_name) AS n_candidates, n_rows
    FROM ({UNLISTED_CITIES}) JOIN cities
        ON replace(lower(strip_accents(trim(city))), 'ß', 'ss')
            = replace(lower(strip_accents(trim(city_name))), 'ß', 'ss')
    WHERE suggested_city IS NULL GROUP BY city, n_rows"""

SCORES_WITH_ALIASES = f"""
    SELECT city, obs_month, count(*) AS n_days, count(*) FILTER (spelling <> city) AS n_aliased,
        {round_half_even("avg(score)", 1)} AS avg_score
    FROM {cleaned(_ALIAS_RESOLVED_RECORDS)} GROUP BY city, obs_month"""

MONTHLY_SCORES = f"""
    SELECT city, obs_month, {MONTHLY_MEANS} FROM {cleaned(TYPED_RECORDS)} GROUP BY city, obs_month"""

SCORES_PER_SNAPSHOT_DAY = f"""
    SELECT snapshot_date, city, obs_month, {MONTHLY_MEANS}
    FROM {cleaned(TYPED_RECORDS, run="snapshot_date")} GROUP BY snapshot_date, city, obs_month"""

EXPORTED_RECORDS = f"""
    WITH dated AS (SELECT * FROM {TYPED_RECORDS} WHERE obs_date IS NOT NULL)
    SELECT record_id, 'json' AS file_format, city, country, epoch_ms(obs_date)::VARCHAR AS stored_date,
        {_MEASURES}, description
    FROM dated
    UNION ALL
    SELECT record_id, 'csv', nullif(city, ''), nullif(country, ''), obs_date::VARCHAR,
        {_MEASURES}, nullif(description, '')
    FROM dated"""
