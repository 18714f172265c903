"""DuckDB reference SQL for the climate queries."""

from fairweather.queries.shared_sql import (
    BOX_PLOT_AGGREGATES,
    SCORED_CLIMATE,
    with_iqr_fences,
    month_name,
    round_half_even,
    season,
)

_ID_COLUMNS = "climate_id, city, obs_year, obs_month"
_MEASURES = (
    "temperature_avg, precipitation_mm, wind_speed_kmh, humidity_percent, sunny_days"
)
_ROWS_WITH_CITY = f"(SELECT * FROM {SCORED_CLIMATE} WHERE city IS NOT NULL)"
_ROWS_WITH_CITY_MONTH = (
    f"(SELECT * FROM {_ROWS_WITH_CITY} WHERE obs_month BETWEEN 1 AND 12)"
)
_CITY_SCORES = (
    f"(SELECT city, avg(score) AS city_score FROM {_ROWS_WITH_CITY} GROUP BY city)"
)
_TEMPERATURES = (
    f"(SELECT city, temperature_avg AS v FROM {_ROWS_WITH_CITY} WHERE v IS NOT NULL)"
)

RECOMMENDED_MONTHS = f"""
    SELECT city, side, row_number() OVER (PARTITION BY city, side
            ORDER BY CASE side WHEN 'best' THEN -month_score ELSE month_score END, obs_month)::INT AS rank,
        obs_month, {month_name("obs_month")} AS month_name, month_score, city_score
    FROM (
        SELECT city, obs_month, avg(score) AS month_score, unnest(['best', 'worst']) AS side
        FROM {_ROWS_WITH_CITY_MONTH} GROUP BY city, obs_month
    ) JOIN {_CITY_SCORES} USING (city)
    QUALIFY rank <= 3"""

SCORE_BREAKDOWN = f"""
    SELECT {_ID_COLUMNS}, {month_name("obs_month")} AS month_name,
        CASE WHEN obs_year BETWEEN 1 AND 9999 AND obs_month BETWEEN 1 AND 12
             THEN make_date(obs_year, obs_month, 1) END AS month_start,
        temp_points, rain_points, wind_points, sun_points, score, category
    FROM {SCORED_CLIMATE}"""

OVERVIEW = f"""
    SELECT count(*) AS n_rows, count(DISTINCT city) AS n_cities, min(obs_year) AS first_year,
        max(obs_year) AS last_year, avg(score) AS avg_score,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE monthly_climate)) AS column_names
    FROM {SCORED_CLIMATE}"""

MEASURE_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS measure, count(v) AS n_values, {round_half_even("avg(v)", 2)} AS mean_value,
        {round_half_even("stddev_samp(v)", 2)} AS std_value, {round_half_even("min(v)", 2)} AS min_value,
        {round_half_even("quantile_cont(v, 0.25)", 2)} AS q1, {round_half_even("median(v)", 2)} AS median,
        {round_half_even("quantile_cont(v, 0.75)", 2)} AS q3, {round_half_even("max(v)", 2)} AS max_value
    FROM (SELECT {name}::DOUBLE AS v FROM {SCORED_CLIMATE})"""
    for name in [*_MEASURES.split(", "), "score"]
)

CATEGORY_COUNTS = f"""
    SELECT category, count(*) AS n_rows, row_number() OVER (ORDER BY n_rows DESC, category)::INT AS rank
    FROM {SCORED_CLIMATE} GROUP BY category"""

MONTH_CLIMATOLOGY = f"""
    SELECT obs_month, {month_name("obs_month")} AS month_name, count(score) AS n_rows,
        avg(score) AS avg_score, avg(temperature_avg) AS avg_temperature,
        avg(precipitation_mm) AS avg_precipitation,
        CASE WHEN avg_score < 60 THEN 'red' WHEN avg_score < 70 THEN 'orange'
             WHEN avg_score < 80 THEN 'lightgreen' ELSE 'darkgreen' END AS color
    FROM (SELECT range::INT AS obs_month FROM range(1, 13)) LEFT JOIN {SCORED_CLIMATE} USING (obs_month)
    GROUP BY obs_month"""

PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY climate_id)::INT AS rank, {_ID_COLUMNS}, {_MEASURES}
    FROM {SCORED_CLIMATE} QUALIFY rank <= 5"""

CLAMPED_MEASURES = f"""
    SELECT {_ID_COLUMNS}, if(c.precipitation_mm < 0, 0, c.precipitation_mm) AS precipitation_mm,
        if(c.wind_speed_kmh < 0, 0, c.wind_speed_kmh) AS wind_speed_kmh,
        if(c.humidity_percent IS NULL, NULL, least(90, greatest(30, c.humidity_percent))) AS humidity_percent,
        if(c.sunny_days IS NULL, NULL, least(25, greatest(5, c.sunny_days))) AS sunny_days,
        if(c.precipitation_mm < 0, 1, 0) + if(c.wind_speed_kmh < 0, 1, 0)
            + if(c.humidity_percent NOT BETWEEN 30 AND 90, 1, 0)
            + if(c.sunny_days NOT BETWEEN 5 AND 25, 1, 0) AS n_clamped
    FROM {SCORED_CLIMATE} c"""

IDEAL_CONDITIONS = f"""
    SELECT {_ID_COLUMNS}, (temperature_avg BETWEEN 22 AND 28) IS TRUE AS ideal_temperature,
        (precipitation_mm < 50) IS TRUE AS ideal_rain, (wind_speed_kmh < 20) IS TRUE AS ideal_wind,
        (sunny_days > 20) IS TRUE AS ideal_sun,
        ideal_temperature AND ideal_rain AND ideal_wind AND ideal_sun AS all_ideal
    FROM {SCORED_CLIMATE}"""

SCORE_BY_DEGREE = f"""
    SELECT floor(temperature_avg)::BIGINT AS degree, count(*) AS n_rows, avg(score) AS avg_score,
        min(score) AS min_score, max(score) AS max_score, avg(precipitation_mm) AS avg_precipitation
    FROM {SCORED_CLIMATE} WHERE temperature_avg IS NOT NULL GROUP BY degree"""

CITY_BOX_PLOTS = f"SELECT city, {BOX_PLOT_AGGREGATES} FROM {with_iqr_fences(_TEMPERATURES, 'city')} GROUP BY city, q1, median, q3"

SCORE_MATRIX = f"""
    SELECT city, {", ".join(f"avg(score) FILTER (obs_month = {m}) AS m{m:02}" for m in range(1, 13))}
    FROM {_ROWS_WITH_CITY_MONTH} GROUP BY city"""

SCORE_RANKING = f"""
    SELECT city, count(*) AS n_rows, avg(score) AS avg_score,
        row_number() OVER (ORDER BY avg_score DESC, city)::INT AS rank
    FROM {_ROWS_WITH_CITY} GROUP BY city"""

RAIN_RANKING = f"""
    SELECT city, count(precipitation_mm) AS n_values, avg(precipitation_mm) AS avg_precipitation,
        row_number() OVER (ORDER BY round(avg_precipitation, 9) NULLS LAST, city)::INT AS rank
    FROM {_ROWS_WITH_CITY} GROUP BY city"""

BEST_DESTINATIONS = f"""
    SELECT obs_month,
        row_number() OVER (PARTITION BY obs_month ORDER BY avg(score) DESC, count(*) DESC, city)::INT AS rank,
        city, avg(score) AS avg_score, count(*) AS n_rows
    FROM {_ROWS_WITH_CITY_MONTH} GROUP BY obs_month, city QUALIFY rank <= 10"""

CRITERIA_PROFILE = f"""
    SELECT city, count(*) AS n_rows, avg(temp_points) / 0.3 AS temp_pct, avg(rain_points) * 4 AS rain_pct,
        avg(wind_points) * 5 AS wind_pct, avg(sun_points) * 4 AS sun_pct
    FROM {_ROWS_WITH_CITY} GROUP BY city"""

SEASONAL_TREND = f"""
    SELECT *, lag(obs_year) OVER years AS previous_year, avg_score - lag(avg_score) OVER years AS score_change
    FROM (
        SELECT city, {season("obs_month")} AS season, obs_year, count(*) AS n_rows, avg(score) AS avg_score
        FROM {_ROWS_WITH_CITY_MONTH} WHERE obs_year IS NOT NULL GROUP BY ALL)
    WINDOW years AS (PARTITION BY city, season ORDER BY obs_year)"""

# DuckDB's upper() maps characters one-to-one, but these (e.g. the German sharp s) expand to multiple characters.
_MULTI_CHAR_UPPERCASE = {
    letter: letter.upper()
    for letter in map(chr, range(0x10000))
    if len(letter.upper()) > 1
}
_UPPERCASE_CITY_CHARS = f"[coalesce(MAP {_MULTI_CHAR_UPPERCASE}[letter], upper(letter)) FOR letter IN string_split(city, '')]"

PRINTABLE_ADVICE = f"""
    SELECT city, array_to_string({_UPPERCASE_CITY_CHARS}, '') AS heading,
        printf('%.1f/100', {round_half_even("city_score", 1)}) AS annual_text,
        coalesce(string_agg(line, '; ' ORDER BY rank) FILTER (side = 'best'), '') AS best_text,
        coalesce(string_agg(line, '; ' ORDER BY rank) FILTER (side = 'worst'), '') AS worst_text
    FROM {_CITY_SCORES} LEFT JOIN (
        SELECT city, side, rank, printf('%s : %.1f/100', month_name, {round_half_even("month_score", 1)}) AS line
        FROM ({RECOMMENDED_MONTHS})
    ) USING (city)
    GROUP BY city, city_score"""

ADVICE_BACKTEST = f"""
    WITH months AS MATERIALIZED {_ROWS_WITH_CITY_MONTH},
    best AS (
        SELECT city, year, is_own, list(obs_month ORDER BY mean DESC, obs_month)[:3] AS three
        FROM (
            SELECT city, year, obs_year = year AS is_own, obs_month, avg(score) AS mean
            FROM months JOIN (SELECT DISTINCT city, obs_year AS year FROM months) USING (city)
            WHERE obs_year <= year GROUP BY ALL)
        GROUP BY ALL)
    SELECT city, year AS obs_year, array_to_string(advised.three, ',') AS recommended_months,
        len(list_intersect(advised.three, own.three))::INT AS n_hits,
        avg(score) FILTER (list_contains(advised.three, obs_month)) AS recommended_score,
        avg(score) FILTER (NOT list_contains(advised.three, obs_month)) AS other_score
    FROM (SELECT city, obs_year AS year, obs_month, score FROM months)
    JOIN (FROM best WHERE NOT is_own) advised USING (city, year) JOIN (FROM best WHERE is_own) own USING (city, year)
    GROUP BY city, year, advised.three, own.three"""
