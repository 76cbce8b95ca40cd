SELECT forecast_site_code, observation_date, count(screen_temperature) AS count_temp,
    CASE WHEN count(screen_temperature) > 0 THEN avg(coalesce(screen_temperature, 0)) END AS avg_temp
FROM valid_reports
GROUP BY forecast_site_code, observation_date
