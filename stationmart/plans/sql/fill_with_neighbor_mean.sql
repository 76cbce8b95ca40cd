SELECT row_id, dt, forecast_site_code, observation_date, observation_time, screen_temperature AS filled_temp
FROM cleaned_reports
WHERE row_id IN (SELECT row_id FROM valid_reports WHERE screen_temperature IS NULL)
