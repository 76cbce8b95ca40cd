SELECT dt, forecast_site_code, observation_date, observation_time, row_id,
    row_number() OVER (ORDER BY dt, forecast_site_code, observed_at, row_id) AS sort_position
FROM valid_reports
