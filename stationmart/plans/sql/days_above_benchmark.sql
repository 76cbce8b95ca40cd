SELECT *, avg(avg_temp) OVER (PARTITION BY fk_site_id, strftime(observation_date, '%Y-%m')) AS benchmark,
    avg_temp - benchmark AS excess
FROM site_days
QUALIFY excess > 1e-9
