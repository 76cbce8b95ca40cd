SELECT fk_site_id, wind_direction, least(wind_speed // 10 * 10, 30) AS speed_band, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY fk_site_id) AS share, max(wind_gust) AS max_gust
FROM stored_facts
WHERE wind_direction BETWEEN 0 AND 15 AND wind_speed >= 0
GROUP BY fk_site_id, wind_direction, speed_band
