SELECT d.fk_site_id, d.observation_date, d.avg_temp, count(*)::INT AS week_days, avg(e.avg_temp) AS week_mean,
    d.avg_temp - max(e.avg_temp) FILTER (e.observation_date = d.observation_date - 1) AS day_change
FROM site_days d
JOIN site_days e ON e.fk_site_id = d.fk_site_id AND d.observation_date - e.observation_date BETWEEN 0 AND 6
GROUP BY d.fk_site_id, d.observation_date, d.avg_temp
