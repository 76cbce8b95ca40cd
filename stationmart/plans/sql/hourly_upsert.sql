-- raw_reports: both_deliveries
SELECT forecast_site_code, observation_date, observation_time, dt,
    wind_direction, wind_speed, wind_gust, visibility, screen_temperature, pressure, significant_weather_code,
    CASE WHEN bool_and(resent) OVER h THEN 'inserted' WHEN resent THEN 'updated' ELSE 'kept' END AS merge_action
FROM valid_reports
WINDOW h AS (PARTITION BY forecast_site_code, observed_at)
QUALIFY row_number() OVER (h ORDER BY resent DESC, dt DESC, row_id DESC) = 1
