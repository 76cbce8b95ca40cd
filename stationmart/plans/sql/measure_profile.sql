WITH cells AS (
    SELECT dt, 'wind_direction' AS measure, wind_direction::DOUBLE AS raw FROM observations
    UNION ALL SELECT dt, 'wind_speed', wind_speed::DOUBLE FROM observations
    UNION ALL SELECT dt, 'wind_gust', wind_gust::DOUBLE FROM observations
    UNION ALL SELECT dt, 'visibility', visibility::DOUBLE FROM observations
    UNION ALL SELECT dt, 'screen_temperature', screen_temperature::DOUBLE FROM observations
    UNION ALL SELECT dt, 'pressure', pressure::DOUBLE FROM observations
    UNION ALL SELECT dt, 'significant_weather_code', significant_weather_code::DOUBLE FROM observations
)
SELECT dt, measure, count(*) FILTER (raw IS NULL OR isnan(raw)) AS n_null, count(*) FILTER (raw = -99) AS n_sentinel,
    count(v) AS n_values, count(DISTINCT v) AS n_distinct,
    min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT *, nullif(nullif(raw, -99), 'NaN') AS v FROM cells)
GROUP BY ALL
