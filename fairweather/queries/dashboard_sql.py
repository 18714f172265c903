"""DuckDB reference SQL for the dashboard queries."""

from fairweather.queries.shared_sql import (
    DEDUPLICATED_FEED,
    CITY_DETAILS,
    MERGED_ROWS,
    SCORED_CLIMATE,
    SCORED_HISTORY,
    TRACKED_CITIES,
    travel_advice,
    clip_lower,
    nan_to_null,
    round_half_even,
)

MONTH_SCORES = f"""
    SELECT city_name, obs_month,
        ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre', 'Octobre',
         'Novembre', 'Décembre'][greatest(obs_month, 0)] AS month_name,
        ['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Jun', 'Jul', 'Aoû', 'Sep', 'Oct', 'Nov',
         'Déc'][greatest(obs_month, 0)] AS month_short,
        {clip_lower("m.temperature", -10)} AS temperature, {clip_lower("m.precipitation", 0)} AS precipitation,
        {clip_lower("m.wind_speed", 0)} AS wind_speed,
        if({nan_to_null("m.humidity")} > 100, 100, {clip_lower("m.humidity", 0)}) AS humidity,
        0.4e0 * if(m.temperature BETWEEN 22 AND 28, 100,
                   greatest(0, 100 - 5 * abs({nan_to_null("m.temperature")} - 25)))
            + 0.35e0 * greatest(0, 100 - 10 * {nan_to_null("m.precipitation")})
            + 0.25e0 * greatest(0, 100 - 3 * {nan_to_null("m.wind_speed")}) AS score
    FROM dashboard_months m"""


def _build_profile_months_sql(cities_expr: str) -> str:
    return f"""(
        SELECT profile_id, city, obs_month, temperature, precipitation, wind_speed,
            if(temperature BETWEEN temp_low AND temp_high, 100,
               greatest(0, 100 - 5 * abs(temperature - (temp_low + temp_high) / 2))) AS temp_score,
            greatest(0, 100 - 10 * precipitation) AS rain_score,
            greatest(0, 100 - 3 * wind_speed) AS wind_score,
            temp_weight + rain_weight + wind_weight AS weight,
            (temp_score * temp_weight + rain_score * rain_weight + wind_score * wind_weight)
                / if(weight > 0, weight, 1) AS score
        FROM (SELECT *, unnest(list_distinct({cities_expr})) AS city FROM traveler_profiles)
        JOIN (SELECT * EXCLUDE (score) FROM ({MONTH_SCORES})) ON city = city_name)"""


_SELECTED_MONTHS = _build_profile_months_sql("[selected_city]")

_COMPARED_MONTHS = f"""(
    SELECT profile_id, unnest(list_distinct(compared_cities)) AS city FROM traveler_profiles
    WHERE list_unique(compared_cities) >= 2) JOIN ({MONTH_SCORES}) ON city = city_name"""

CHART_SERIES = f"""
    SELECT city_name, unnest(['temperature', 'precipitation', 'wind_speed', 'score']) AS series, obs_month,
        unnest([temperature, precipitation, wind_speed, score]) AS y
    FROM ({MONTH_SCORES})"""

OFFERED_CITIES = """
    SELECT city_name, row_number() OVER (ORDER BY city_name)::INT AS rank, count(*) AS n_months
    FROM dashboard_months GROUP BY city_name"""

KPIS = f"""
    SELECT profile_id, selected_city AS city, count(obs_month) AS n_months,
        avg(temperature) AS avg_temperature, avg(precipitation) AS avg_precipitation,
        avg(wind_speed) AS avg_wind_kmh, avg(score) AS avg_score
    FROM traveler_profiles LEFT JOIN {_SELECTED_MONTHS} USING (profile_id)
    GROUP BY profile_id, selected_city"""

PERSONAL_SCORES = f"""
    SELECT profile_id, city, obs_month, temp_score, rain_score, wind_score, score FROM {_SELECTED_MONTHS}"""

PERSONAL_EXTREMES = f"""
    SELECT profile_id, side, row_number() OVER (PARTITION BY profile_id, side
            ORDER BY round(score, 9) * if(side = 'best', -1, 1), obs_month)::INT AS rank,
        city, obs_month, score, temperature, precipitation, wind_speed
    FROM (SELECT *, unnest(['best', 'worst']) AS side FROM {_SELECTED_MONTHS}) QUALIFY rank <= 3"""

TRIP_SHORTLIST = f"""
    SELECT profile_id, row_number() OVER (PARTITION BY profile_id
            ORDER BY round(score, 9) DESC, obs_month, city)::INT AS rank, city, obs_month, score
    FROM {_build_profile_months_sql("list_append(compared_cities, selected_city)")} QUALIFY rank <= 3"""

COMPARISON_TABLE = f"""
    SELECT profile_id, city, {round_half_even("avg(score)", 1)} AS avg_score,
        {round_half_even("avg(temperature)", 1)} AS avg_temperature,
        {round_half_even("avg(precipitation)", 1)} AS avg_precipitation,
        {round_half_even("avg(wind_speed)", 1)} AS avg_wind_kmh
    FROM {_COMPARED_MONTHS} GROUP BY profile_id, city"""

COMPARISON_CHART = (
    f"SELECT profile_id, city, obs_month, month_name, score FROM {_COMPARED_MONTHS}"
)

_ZERO_SNAPPED_MEANS = ", ".join(
    f"if(abs(avg({nan_to_null(name)})) <= 1e-9, 0, avg({nan_to_null(name)})) AS {name}"
    for name in ("temperature", "precipitation", "wind_speed", "humidity")
)

TYPICAL_YEAR = f"""
    SELECT city AS city_name, month(obs_date)::INT AS obs_month, {_ZERO_SNAPPED_MEANS}, count(*) AS n_days
    FROM {MERGED_ROWS} WHERE obs_date IS NOT NULL AND city IN {TRACKED_CITIES} GROUP BY 1, 2"""

OPPORTUNITIES = f"""
    SELECT profile_id, city, obs_date, score, temperature, precipitation, wind_speed
    FROM (
        SELECT *, temp_weight + rain_weight + wind_weight AS weight,
            (temp_weight * if(temperature BETWEEN temp_low AND temp_high, 100,
                              greatest(0, 100 - 5 * abs(temperature - (temp_low + temp_high) / 2)))
                + rain_weight * greatest(0, 100 - 10 * precipitation)
                + wind_weight * greatest(0, 100 - 3 * wind_speed)) / if(weight > 0, weight, 1) AS score
        FROM (SELECT *, unnest(list_distinct(list_append(compared_cities, selected_city))) AS city
              FROM traveler_profiles)
        JOIN (SELECT * EXCLUDE (score) FROM {DEDUPLICATED_FEED}) USING (city))
    WHERE round(score, 9) >= 80
    QUALIFY lag(obs_date) OVER (PARTITION BY profile_id, city ORDER BY obs_date) IS DISTINCT FROM obs_date - 1"""

CITY_GUIDES = f"""
    SELECT city, country, city_score, best_months, obs_date, current_score, recommendation
    FROM {CITY_DETAILS}
    LEFT JOIN (SELECT city, avg(score) AS city_score FROM {SCORED_CLIMATE} GROUP BY city) USING (city)
    LEFT JOIN (
        SELECT city, array_to_string(list(obs_month ORDER BY mean DESC, obs_month)[:3], ',') AS best_months
        FROM (SELECT city, obs_month, avg(score) AS mean FROM {SCORED_CLIMATE} GROUP BY ALL)
        WHERE obs_month BETWEEN 1 AND 12 GROUP BY city) USING (city)
    LEFT JOIN (
        SELECT city, obs_date, score AS current_score, {travel_advice("score")} AS recommendation FROM {SCORED_HISTORY}
        QUALIFY history_id = max(history_id) OVER (PARTITION BY city)) USING (city)"""
