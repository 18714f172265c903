"""DuckDB reference SQL for the feed queries."""

from fairweather.queries.shared_sql import (
    DEDUPLICATED_FEED,
    CITY_DETAILS,
    MERGED_ROWS,
    SCORED_CLIMATE,
    SCORED_HISTORY,
    TRACKED_CITIES,
    VALID_FEED,
    travel_advice,
)

_MEASURES = "temperature, humidity, precipitation, wind_speed"

# Each ``*_ok`` flag is true if the measure is valid, false if it is out of range, and null if it is missing.
_VALIDATED_FEED = """(
    SELECT *, temperature BETWEEN -50 AND 60 AS temperature_ok, humidity BETWEEN 0 AND 100 AS humidity_ok,
        precipitation >= 0 AS precipitation_ok, wind_speed BETWEEN 0 AND 200 AS wind_speed_ok
    FROM (
        SELECT feed_id, city, obs_date, extracted_at,
            nullif(COLUMNS('temperature|humidity|precipitation|wind_speed'), 'NaN'::DOUBLE)
        FROM daily_feed))"""


def _concat_matching_measures(predicate: str) -> str:
    case_exprs = (
        f"CASE WHEN {name}_ok {predicate} THEN '{name}' END"
        for name in _MEASURES.split(", ")
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"


CLEAN_FEED = f"SELECT min(feed_id) AS feed_id, * EXCLUDE (feed_id) FROM {VALID_FEED} GROUP BY ALL"

REJECTED_ROWS = f"""
    SELECT DISTINCT feed_id, city, obs_date, extracted_at,
        {_concat_matching_measures("IS NULL")} AS missing_measures,
        {_concat_matching_measures("IS FALSE")} AS out_of_range
    FROM {_VALIDATED_FEED} WHERE missing_measures <> '' OR out_of_range <> ''"""

CLEANING_AUDIT = f"""
    SELECT extracted_at::DATE AS run_date, sum(copies)::BIGINT AS rows_in, count(*) AS rows_distinct,
        count(*) FILTER (temperature_ok AND humidity_ok AND precipitation_ok AND wind_speed_ok) AS rows_out,
        count(*) FILTER (temperature_ok IS NOT TRUE) AS bad_temperature,
        count(*) FILTER (humidity_ok IS NOT TRUE) AS bad_humidity,
        count(*) FILTER (precipitation_ok IS NOT TRUE) AS bad_precipitation,
        count(*) FILTER (wind_speed_ok IS NOT TRUE) AS bad_wind
    FROM (SELECT * EXCLUDE (feed_id), count(*) AS copies FROM {_VALIDATED_FEED} GROUP BY ALL)
    GROUP BY run_date"""

MERGED_HISTORY = f"SELECT * FROM {MERGED_ROWS}"

# The second merge inserts no rows, so only the second cutoff determines whether a row is archived or live.
ADVICE_OVER_BOTH_STORES = f"""
    SELECT city, count(*) FILTER (obs_date < DATE '2024-12-01') AS n_archived, count(*) - n_archived AS n_live,
        avg(score) AS avg_score, max(score) AS best_score, last(score ORDER BY origin DESC, origin_id) AS current_score,
        {travel_advice("current_score")} AS recommendation
    FROM {MERGED_ROWS} WHERE city IN {TRACKED_CITIES} GROUP BY city"""

KEY_CONFLICTS = """
    SELECT city, obs_date, count(feed_id) AS batch_rows, count(history_id) AS stored_rows,
        CASE WHEN stored_rows > 0 THEN 'already_stored' ELSE 'repeated_in_batch' END AS reason
    FROM (SELECT * FROM daily_feed UNION ALL BY NAME SELECT * FROM feed_history)
    WHERE city IS NOT NULL AND obs_date IS NOT NULL
    GROUP BY city, obs_date HAVING batch_rows > 0 AND batch_rows + stored_rows > 1"""

CONDITIONS_MAP = f"""
    SELECT city, country, latitude, longitude, obs_date, {_MEASURES}, score,
        {travel_advice("score")} AS recommendation
    FROM {SCORED_HISTORY} JOIN {CITY_DETAILS} USING (city)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY history_id DESC) = 1"""

QUALITY_REPORT = f"""
    SELECT DATE '2025-01-03' AS run_date, count(*) AS total_records, count(DISTINCT [city]) AS cities_covered,
        avg(score) AS avg_score, (run_date - max(obs_date))::INT AS freshness_days,
        concat_ws('; ', CASE WHEN freshness_days > 2 THEN 'Données pas assez récentes' END,
            CASE WHEN avg_score < 50 THEN 'Score global faible' END) AS issues
    FROM {MERGED_ROWS}"""

CITY_QUALITY_REPORT = f"""
    SELECT city, count(obs_date) AS n_days, min(obs_date) AS first_date, max(obs_date) AS last_date,
        last_date - first_date + 1 - n_days AS missing_days, avg(score) AS avg_score,
        (DATE '2025-01-01' - last_date)::INT AS freshness_days, n_days = 0 OR freshness_days > 2 AS stale,
        n_days > 0 AND avg_score < 50 AS low_score
    FROM {CITY_DETAILS} LEFT JOIN {DEDUPLICATED_FEED} USING (city) GROUP BY city"""

PERIOD_COMPARISON = f"""
    SELECT date_trunc('month', obs_date)::DATE AS period_start, city, count(*) AS n_days,
        avg(score) AS avg_score, avg(temperature) AS avg_temperature, avg(precipitation) AS avg_precipitation,
        avg(wind_speed) AS avg_wind_kmh,
        row_number() OVER (PARTITION BY period_start ORDER BY avg_score DESC, city)::INT AS rank
    FROM {DEDUPLICATED_FEED}
    WHERE city IN {TRACKED_CITIES} AND obs_date BETWEEN '2024-08-15' AND '2024-11-30'
        AND wind_speed < 20 AND score >= 65
    GROUP BY period_start, city"""

ALERT_SPELLS = f"""
    SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_days,
        min(score) AS worst_score, sum(precipitation) AS total_precipitation, max(wind_speed) AS max_wind_kmh
    FROM (
        SELECT *, count(*) FILTER (starts_spell) OVER (PARTITION BY city ORDER BY obs_date) AS spell
        FROM (
            SELECT *, lag(obs_date) OVER (PARTITION BY city ORDER BY obs_date)
                IS DISTINCT FROM obs_date - 1 AS starts_spell
            FROM {DEDUPLICATED_FEED} WHERE score < 50))
    GROUP BY city, spell"""

BEST_WEEKS = f"""
    SELECT city, start_date, start_date + 6 AS end_date, avg(score) AS avg_score, min(score) AS worst_score,
        avg(temperature) AS avg_temperature, sum(precipitation) AS total_precipitation
    FROM (SELECT *, obs_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS start_date FROM {DEDUPLICATED_FEED})
    GROUP BY city, start_date HAVING count(*) = 7
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY avg_score DESC, start_date) = 1"""

DEPARTURES_FROM_NORMAL = f"""
    SELECT d.city, obs_date, temperature, count(temperature_avg) AS n_values,
        avg(temperature_avg) AS normal_temperature, temperature - normal_temperature AS departure
    FROM {DEDUPLICATED_FEED} d LEFT JOIN {SCORED_CLIMATE} c ON d.city = c.city AND month(obs_date) = obs_month
    GROUP BY d.city, obs_date, temperature"""

ARCHIVED_AND_LIVE_ROWS = """
    SELECT history_id, if(obs_date < DATE '2024-08-01', 'archive', 'live') AS store,
        if(store = 'archive', date_trunc('month', obs_date)::DATE, NULL) AS archive_month,
        CASE WHEN obs_date < DATE '2024-06-15' THEN DATE '2024-06-15'
             WHEN store = 'archive' THEN DATE '2024-08-01' END AS archive_cutoff,
        * EXCLUDE (history_id)
    FROM feed_history"""
