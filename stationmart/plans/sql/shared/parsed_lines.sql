WITH texts AS (
    SELECT line_id, dt, file_name, regexp_replace(line_text, '^' || chr(65279), '') AS line,
        line = 'ForecastSiteCode,ObservationTime,ObservationDate,WindDirection,WindSpeed,WindGust,Visibility,'
            || 'ScreenTemperature,Pressure,SignificantWeatherCode,SiteName,Latitude,Longitude,Region,Country'
            AS is_header
    FROM csv_lines
), split AS (
    SELECT *, [
        CASE WHEN v NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN v END
        FOR v IN [
            CASE WHEN q LIKE '"%' THEN replace(q[2:-2], '""', '"') ELSE q END
            FOR q IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
    ] AS f
    FROM texts
), typed AS (
    SELECT *,
        try_cast(f[1] AS BIGINT) AS forecast_site_code,
        try_cast(f[2] AS INT) AS observation_time,
        f[3] AS observation_date,
        try_cast(f[4] AS INT) AS wind_direction,
        try_cast(f[5] AS INT) AS wind_speed,
        try_cast(f[6] AS INT) AS wind_gust,
        try_cast(f[7] AS INT) AS visibility,
        try_cast(f[8] AS DOUBLE) AS screen_temperature,
        try_cast(f[9] AS INT) AS pressure,
        try_cast(f[10] AS INT) AS significant_weather_code,
        f[11] AS site_name,
        try_cast(f[12] AS DOUBLE) AS latitude,
        try_cast(f[13] AS DOUBLE) AS longitude,
        f[14] AS region,
        f[15] AS country
    FROM split
)
SELECT * EXCLUDE (line, f), CASE
    WHEN line IS NULL OR line = '' OR is_header THEN 'skipped'
    WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,){15}') THEN 'wrong_shape'
    WHEN list_contains([regexp_full_match(f[i], '[+-]?[0-9]+') FOR i IN [1, 2, 4, 5, 6, 7, 9, 10]], false)
        OR list_contains([regexp_full_match(f[i], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') FOR i IN [8, 12, 13]], false)
        OR list_contains([f[i] IS NOT NULL AND try_cast(f[i] AS INT) IS NULL FOR i IN [2, 4, 5, 6, 7, 9, 10]], true)
        OR (f[1] IS NOT NULL AND forecast_site_code IS NULL)
        OR isinf(screen_temperature) OR isinf(latitude) OR isinf(longitude) THEN 'bad_number'
    ELSE 'good'
END AS status
FROM typed
