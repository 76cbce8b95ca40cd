SELECT row_id, dt, forecast_site_code, observation_time, observation_date, reason
FROM checked_reports
WHERE reason IS NOT NULL
