SELECT row_id, forecast_site_code, observation_date, observation_time, screen_temperature
FROM valid_reports
WHERE day_night = 'D'
