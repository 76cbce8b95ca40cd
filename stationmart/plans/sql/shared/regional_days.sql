SELECT region, fk_site_id, observation_date, max(avg_temp) AS avg_temp
FROM stored_daily JOIN stored_geo ON fk_location_id = location_id
WHERE NOT isnan(avg_temp)
GROUP BY ALL
