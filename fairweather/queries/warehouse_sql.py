"""DuckDB reference SQL for the warehouse queries."""

from fairweather.queries.shared_sql import (
    CITY_DETAILS,
    MERGED_ROWS,
    SCORED_CLIMATE,
    season,
)


def _cast_decimal(value: str, precision: int, scale: int = 2) -> str:
    """Cast to DECIMAL via VARCHAR so rounding uses the decimal representation, not its binary approximation."""
    return f"TRY_CAST({value}::VARCHAR AS DECIMAL({precision}, {scale}))"


_KEYED_CITIES = (
    f"(SELECT *, row_number() OVER (ORDER BY city_id) AS city_key FROM {CITY_DETAILS})"
)

_FACT_KEY_COLUMNS = """city_key * 100000000 + strftime(full_date, '%Y%m%d')::INT AS fact_id, city_key,
    strftime(full_date, '%Y%m%d')::INT AS date_key, city_name, country, full_date"""

_LATEST_MONTHLY_CLIMATE = f"""(
    SELECT *, make_date(obs_year, obs_month, 1) AS full_date
    FROM {SCORED_CLIMATE} JOIN {_KEYED_CITIES} USING (city)
    WHERE obs_year BETWEEN 1 AND 9999 AND obs_month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY city, obs_year, obs_month ORDER BY climate_id DESC) = 1)"""

CITY_DIMENSION = f"""
    SELECT city_id AS city_key, city_name, country, {_cast_decimal("latitude", 10, 8)} AS latitude,
        {_cast_decimal("longitude", 11, 8)} AS longitude, timezone, climate_zone
    FROM cities QUALIFY row_number() OVER (PARTITION BY city_name, country ORDER BY city_id) = 1"""

DATE_DIMENSION = f"""
    SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS obs_year,
        month(full_date)::INT AS obs_month, monthname(full_date) AS month_name,
        quarter(full_date)::INT AS quarter, {season("obs_month")} AS season,
        isodow(full_date) >= 6 AS is_weekend, (isodow(full_date) - 1)::INT AS day_of_week
    FROM (
        SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS full_date
        FROM daily_series)"""

CATEGORY_DIMENSION = f"""
    SELECT category_key, category_name, low_score, high_score, low_score || '-' || high_score AS score_range,
        printf('Météo notée de %d à %d sur 100', low_score, high_score) AS description, color_code,
        recommendation, count(score) AS n_rows
    FROM (
        VALUES (1, 'Mauvais', 0, 34, 'red', 'Période à éviter'),
            (2, 'Moyen', 35, 49, 'red', 'Période à éviter'),
            (3, 'Bon', 50, 64, 'red', 'Période acceptable'),
            (4, 'Très bon', 65, 79, 'orange', 'Bonne période'),
            (5, 'Excellent', 80, 100, 'darkgreen', 'Excellente période')
    ) bands(category_key, category_name, low_score, high_score, color_code, recommendation)
    LEFT JOIN {SCORED_CLIMATE} ON score BETWEEN low_score AND high_score GROUP BY ALL"""

MONTHLY_FACTS = f"""
    SELECT {_FACT_KEY_COLUMNS}, {_cast_decimal("temperature_avg", 5)} AS temperature_avg,
        {_cast_decimal("precipitation_mm", 6)} AS precipitation_mm,
        {_cast_decimal("wind_speed_kmh", 5)} AS wind_speed_kmh,
        {_cast_decimal("humidity_percent", 5)} AS humidity_percent, sunny_days, score
    FROM {_LATEST_MONTHLY_CLIMATE}"""

DAILY_FACTS = f"""
    SELECT {_FACT_KEY_COLUMNS}, if(origin = 'history', 1, 2) AS load_number,
        {_cast_decimal("temperature", 5)} AS temperature_avg, {_cast_decimal("precipitation", 6)} AS precipitation_mm,
        {_cast_decimal("wind_speed", 5)} AS wind_speed_kmh, {_cast_decimal("humidity", 5)} AS humidity_percent, score
    FROM (SELECT *, obs_date AS full_date FROM {MERGED_ROWS}) JOIN {_KEYED_CITIES} USING (city)
    WHERE full_date IS NOT NULL"""

SEASON_REPORT = f"""
    SELECT country, obs_year, season, count(DISTINCT city) AS n_cities, count(*) AS n_facts,
        avg(score) AS avg_score, count(*) FILTER (score >= 80) AS n_excellent,
        first(city ORDER BY city_score DESC, city) AS best_city
    FROM (
        SELECT *, {season("obs_month")} AS season,
            avg(score) OVER (PARTITION BY city, obs_year, season) AS city_score
        FROM {_LATEST_MONTHLY_CLIMATE} WHERE country IS NOT NULL)
    GROUP BY country, obs_year, season"""
