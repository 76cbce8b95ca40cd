SELECT forecast_site_code, observation_date, observation_time, observed_at,
    arg_max(screen_temperature, row_id) FILTER (screen_temperature IS NOT NULL) AS temperature
FROM valid_reports
GROUP BY ALL
