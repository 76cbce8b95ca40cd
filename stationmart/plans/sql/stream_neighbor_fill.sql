SELECT row_id, forecast_site_code, lead(row_id) OVER w AS next_row_id,
    (lag(screen_temperature) OVER w + lead(screen_temperature) OVER w) / 2 AS filled_temp
FROM valid_reports
WINDOW w AS (PARTITION BY forecast_site_code ORDER BY row_id)
QUALIFY screen_temperature IS NULL AND next_row_id IS NOT NULL
