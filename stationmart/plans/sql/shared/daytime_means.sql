SELECT forecast_site_code, observation_date, count(*) AS n_rows, count(screen_temperature) AS count_temp,
    sum(screen_temperature) / count(*) AS avg_temp, max(screen_temperature) AS max_temp
FROM valid_reports
WHERE day_night = 'D'
GROUP BY ALL
