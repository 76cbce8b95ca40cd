SELECT row_id, forecast_site_code, observation_date, observation_time, prev_temp, next_temp,
    (prev_temp + next_temp) / 2 AS filled_temp
FROM flanked_reports
WHERE screen_temperature IS NULL
