SELECT forecast_site_code, max(observed_at) AS last_report_at,
    last(wind_speed ORDER BY observed_at, row_id) AS wind_speed,
    last(pressure ORDER BY observed_at, row_id) AS pressure,
    max(observed_at) FILTER (screen_temperature IS NOT NULL) AS last_temp_at,
    last(screen_temperature ORDER BY observed_at, row_id) FILTER (screen_temperature IS NOT NULL) AS last_temp,
    count(*) AS n_rows
FROM valid_reports
GROUP BY forecast_site_code
