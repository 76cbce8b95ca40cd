SELECT *, lag(screen_temperature) OVER w AS prev_temp, lead(screen_temperature) OVER w AS next_temp
FROM valid_reports
WINDOW w AS (PARTITION BY forecast_site_code ORDER BY observed_at, row_id)
