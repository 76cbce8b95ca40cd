WITH frost AS (
    SELECT forecast_site_code, observed_at, min(screen_temperature) AS reading,
        lag(observed_at) OVER (PARTITION BY forecast_site_code ORDER BY observed_at) AS earlier
    FROM valid_reports
    WHERE screen_temperature < 0
    GROUP BY forecast_site_code, observed_at
), numbered AS (
    SELECT *, count(*) FILTER (date_diff('hour', earlier, observed_at) > 3)
        OVER (PARTITION BY forecast_site_code ORDER BY observed_at) AS episode
    FROM frost
)
SELECT forecast_site_code, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS frost_hours,
    min(reading) AS min_temp
FROM numbered
GROUP BY forecast_site_code, episode
