SELECT fk_site_id, observation_date, max(avg_temp) AS avg_temp
FROM stored_daily
WHERE NOT isnan(avg_temp)
GROUP BY ALL
