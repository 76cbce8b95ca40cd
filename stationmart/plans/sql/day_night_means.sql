SELECT forecast_site_code, observation_date, day_night, count(*) AS n_rows, count(screen_temperature) AS count_temp,
    sum(screen_temperature) / count(*) AS avg_temp, avg(screen_temperature) AS plain_mean
FROM valid_reports
GROUP BY ALL
