SELECT forecast_site_code, observation_date,
    count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
    sum(screen_temperature) FILTER (NOT late) / count(*) FILTER (NOT late) AS avg_before,
    sum(screen_temperature) / count(*) AS avg_after
FROM (SELECT *, strftime(observation_date, '%Y%m') < dt[1:6] AS late FROM valid_reports WHERE day_night = 'D')
GROUP BY ALL
HAVING bool_or(late)
