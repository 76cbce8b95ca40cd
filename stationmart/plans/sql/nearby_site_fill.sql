SELECT h.forecast_site_code, h.observation_date, h.observation_time,
    count(d.temperature)::INT AS n_donors, avg(d.temperature) AS filled_temp
FROM site_hours h
LEFT JOIN three_nearest n USING (forecast_site_code)
LEFT JOIN site_hours d ON d.forecast_site_code = n.neighbor_code AND d.observed_at = h.observed_at
WHERE h.temperature IS NULL
GROUP BY ALL
