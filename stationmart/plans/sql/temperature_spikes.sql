SELECT h.forecast_site_code, h.observed_at, h.temperature, p.temperature AS prev_temp, n.temperature AS next_temp
FROM site_hours h
JOIN site_hours p ON p.forecast_site_code = h.forecast_site_code AND p.observed_at = h.observed_at - to_hours(1)
JOIN site_hours n ON n.forecast_site_code = h.forecast_site_code AND n.observed_at = h.observed_at + to_hours(1)
WHERE (round(h.temperature - p.temperature, 6) > 5 AND round(h.temperature - n.temperature, 6) > 5)
    OR (round(h.temperature - p.temperature, 6) < -5 AND round(h.temperature - n.temperature, 6) < -5)
