SELECT dt, observation_date, count(*) AS n_rows, count(DISTINCT fk_site_id) AS n_sites,
    count(nullif(screen_temperature, 'NaN')) AS n_readings,
    min(observation_time) AS first_hour, max(observation_time) AS last_hour
FROM stored_facts
GROUP BY ALL
