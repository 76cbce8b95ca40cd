SELECT region, obs_month, 'highest' AS extreme, forecast_site_code, observation_date, observation_time,
    screen_temperature AS temperature
FROM valid_reports
QUALIFY screen_temperature = max(screen_temperature) OVER (PARTITION BY region, obs_month)
UNION
SELECT region, obs_month, 'lowest' AS extreme, forecast_site_code, observation_date, observation_time,
    screen_temperature AS temperature
FROM valid_reports
QUALIFY screen_temperature = min(screen_temperature) OVER (PARTITION BY region, obs_month)
