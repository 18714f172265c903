"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They reimplement the business rules without the library's constants, so they serve as an independent check.
"""


def number(text: str) -> str:
    """Cast text to a double, returning null if it is invalid or not finite."""
    return f"(CASE WHEN isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"nullif({value}, 'NaN'::DOUBLE)"


def clip_lower(value: str, lower_bound: int) -> str:
    """Clip the value to a minimum of ``lower_bound``, replacing NaN with null."""
    return f"(CASE WHEN {value} < {lower_bound} THEN {lower_bound} ELSE {nan_to_null(value)} END)"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null for anything else."""
    parsed_date = f"TRY_CAST({text} AS DATE)"
    return f"(CASE WHEN length({text}) = 10 AND {parsed_date}::VARCHAR = {text} THEN {parsed_date} END)"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even, treating values within 1e-9 of the midpoint as ties."""
    scaled = f"(({value}) * 1e{decimals})"
    return f"""(CASE WHEN abs({scaled} - floor({scaled}) - 0.5) <= 1e{decimals - 9}
        THEN 2 * ceil(floor({scaled}) / 2) ELSE round({scaled}) END / 1e{decimals})"""


def season(month: str) -> str:
    """Map a month number to its French season name."""
    return f"""(CASE WHEN {month} IN (3, 4, 5) THEN 'Printemps' WHEN {month} IN (6, 7, 8) THEN 'Été'
        WHEN {month} IN (9, 10, 11) THEN 'Automne' ELSE 'Hiver' END)"""


def month_name(month: str) -> str:
    """Map a month number to its English name, or null if it is outside 1 to 12."""
    return f"(CASE WHEN {month} BETWEEN 1 AND 12 THEN monthname(make_date(2000, {month}, 1)) END)"


def travel_advice(score: str) -> str:
    """Map a score to its travel advice label."""
    return f"""(CASE WHEN {score} >= 80 THEN 'Excellente période' WHEN {score} >= 65 THEN 'Bonne période'
        WHEN {score} >= 50 THEN 'Période acceptable' ELSE 'Période à éviter' END)"""


def with_iqr_fences(relation: str, group_by: str) -> str:
    """Add per-group quartiles and IQR fences for ``v``, and a ``side`` column flagging low and high outliers."""
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
            CASE WHEN v < fence_low - 1e-9 THEN 'low' WHEN v > fence_high + 1e-9 THEN 'high' END AS side
        FROM {relation} JOIN (
            SELECT {group_by}, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3
            FROM {relation} GROUP BY ALL
        ) USING ({group_by}))"""


BOX_PLOT_AGGREGATES = """count(*) AS n_values, q1, median, q3,
    least(min(v) FILTER (side IS NULL), q1) AS whisker_low,
    greatest(max(v) FILTER (side IS NULL), q3) AS whisker_high, count(side) AS n_outliers"""

TRACKED_CITIES = "(SELECT city_name FROM cities)"

CITY_DETAILS = """(
    SELECT city_name AS city, * FROM cities
    QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY city_id) = 1)"""

SCORED_CLIMATE = """(
    SELECT *, temp_points + rain_points + wind_points + sun_points AS score,
        CASE WHEN score >= 80 THEN 'Excellent' WHEN score >= 65 THEN 'Très bon' WHEN score >= 50 THEN 'Bon'
             WHEN score >= 35 THEN 'Moyen' ELSE 'Mauvais' END AS category
    FROM (
        SELECT climate_id, city, obs_year, obs_month, sunny_days,
            nullif(COLUMNS('_(avg|mm|kmh|percent)$'), 'NaN'::DOUBLE),
            CASE WHEN temperature_avg BETWEEN 22 AND 28 THEN 30 WHEN temperature_avg BETWEEN 18 AND 32 THEN 25
                 WHEN temperature_avg BETWEEN 15 AND 35 THEN 20 WHEN temperature_avg BETWEEN 10 AND 38 THEN 15
                 ELSE 5 END AS temp_points,
            CASE WHEN precipitation_mm <= 30 THEN 25 WHEN precipitation_mm <= 50 THEN 20
                 WHEN precipitation_mm <= 80 THEN 15 WHEN precipitation_mm <= 120 THEN 10
                 ELSE 5 END AS rain_points,
            CASE WHEN wind_speed_kmh <= 15 THEN 20 WHEN wind_speed_kmh <= 25 THEN 15
                 WHEN wind_speed_kmh <= 35 THEN 10 ELSE 5 END AS wind_points,
            CASE WHEN sunny_days >= 22 THEN 25 WHEN sunny_days >= 18 THEN 20 WHEN sunny_days >= 14 THEN 15
                 WHEN sunny_days >= 10 THEN 10 ELSE 5 END AS sun_points
        FROM monthly_climate))"""

_DAILY_SCORE = """
    CASE WHEN temperature BETWEEN 22 AND 28 THEN 30 WHEN temperature BETWEEN 18 AND 32 THEN 25
         WHEN temperature BETWEEN 15 AND 35 THEN 20 ELSE 10 END
    + CASE WHEN precipitation <= 1 THEN 25 WHEN precipitation <= 5 THEN 20 ELSE 10 END
    + CASE WHEN wind_speed <= 15 THEN 20 WHEN wind_speed <= 25 THEN 15 ELSE 10 END
    + CASE WHEN humidity BETWEEN 40 AND 70 THEN 25 WHEN humidity BETWEEN 30 AND 80 THEN 20 ELSE 10 END"""

SCORED_HISTORY = f"(SELECT *, {_DAILY_SCORE} AS score FROM feed_history)"

VALID_FEED = f"""(
    SELECT *, {_DAILY_SCORE} AS score FROM daily_feed
    WHERE temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100
        AND {nan_to_null("precipitation")} >= 0 AND wind_speed BETWEEN 0 AND 200)"""

DEDUPLICATED_FEED = f"""(
    SELECT * FROM {VALID_FEED} WHERE city IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY feed_id) = 1)"""

MERGED_ROWS = f"""(
    SELECT * FROM (
        SELECT 'history' AS origin, * RENAME (history_id AS origin_id) FROM {SCORED_HISTORY}
        UNION ALL SELECT 'feed', * FROM {VALID_FEED})
    QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY origin DESC, origin_id) = 1)"""

TYPED_RECORDS = f"""(
    SELECT record_id, data_type, snapshot_date, ville AS city, pays AS country,
        {parse_iso_date("obs_date")} AS obs_date, {number("temperature")} AS temperature,
        {number("humidite")} AS humidity, {number("pression")} AS pressure,
        {number("vent_vitesse")} AS wind_ms, description
    FROM raw_observations)"""


def winners(records: str, arrival: str = "record_id", run: str = "NULL") -> str:
    """Deduplicate dated ``records`` per run, city and date, preferring realtime, then the latest record."""
    return f"""(
        SELECT *, month(obs_date)::INT AS obs_month, year(obs_date)::INT AS obs_year,
            count(*) OVER (PARTITION BY {run}, city, obs_date) AS n_versions
        FROM {records} WHERE obs_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {run}, city, obs_date
            ORDER BY data_type = 'realtime' DESC, snapshot_date DESC, {arrival} DESC) = 1)"""


def impute_missing_measures(daily_records: str, run: str = "NULL") -> str:
    """Impute missing measures in ``daily_records`` with the mean for the same run, city and month."""
    measures = ("temperature", "humidity", "pressure", "wind_ms")
    imputed_columns = ", ".join(
        f"coalesce({name}, avg({name}) OVER peers) AS {name}" for name in measures
    )
    imputed_count = " + ".join(
        f"({name} IS NULL AND count({name}) OVER peers > 0)::INT" for name in measures
    )
    return f"""(
        SELECT {imputed_count} AS n_filled, * REPLACE ({imputed_columns}) FROM {daily_records}
        WINDOW peers AS (PARTITION BY {run}, city, obs_month))"""


def cleaned(records: str, arrival: str = "record_id", run: str = "NULL") -> str:
    """Deduplicate, impute and score the ``records`` of tracked cities."""
    return f"""(
        SELECT *, CASE WHEN temperature IS NULL OR humidity IS NULL THEN 100 ELSE greatest(0, least(100,
            0.4e0 * (100 - 4 * abs(temperature - 22.5)) + 0.2e0 * (100 - 2 * abs(humidity - 50))
            + 0.2e0 * greatest(0, coalesce(100 - 10 * wind_ms, 0)))) END AS score
        FROM {impute_missing_measures(winners(records, arrival, run), run)} WHERE city IN {TRACKED_CITIES})"""


MONTHLY_MEANS = f"""{round_half_even("avg(temperature)", 1)} AS avg_temperature,
    {round_half_even("avg(humidity)", 1)} AS avg_humidity, {round_half_even("avg(wind_ms)", 1)} AS avg_wind_ms,
    {round_half_even("avg(score)", 1)} AS avg_score, count(*) AS n_days"""


def top_three_months(daily_records: str) -> str:
    """Select each city's top three months by the rounded mean score of its ``daily_records``."""
    return f"""
        SELECT city, row_number() OVER (PARTITION BY city ORDER BY avg_score DESC, obs_month)::INT AS rank,
            obs_month, avg_score, n_days
        FROM (SELECT city, obs_month, {MONTHLY_MEANS} FROM {daily_records} GROUP BY city, obs_month)
        QUALIFY rank <= 3"""


API_CALLS = """(
    SELECT *, fetched_at::DATE AS snapshot_date,
        CASE WHEN status_code = 401 AND contains(url, 'timemachine')
                  AND (reply ->> 'message') ILIKE '%subscription%' THEN 'subscription_required'
             WHEN status_code < 400 AND json_type(reply) = 'OBJECT' THEN 'ok' ELSE 'error' END AS outcome
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS reply FROM api_responses))"""
