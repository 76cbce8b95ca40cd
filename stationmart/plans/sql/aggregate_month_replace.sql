SELECT * FROM stored_daily WHERE strftime(observation_date, '%Y%m') NOT IN (SELECT dt[1:6] FROM observations)
UNION ALL
SELECT * EXCLUDE (load_key, dt)
FROM derived_daily d
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT dt FROM observations) later
    WHERE later.dt > d.dt AND later.dt[1:6] = strftime(d.observation_date, '%Y%m')
)
