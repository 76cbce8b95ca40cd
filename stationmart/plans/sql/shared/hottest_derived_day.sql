SELECT observation_date, avg_temp, temperature, region, country, forecast_site_code, site_name, latitude, longitude
FROM derived_daily
JOIN derived_geo ON fk_location_id = location_id
JOIN derived_sites ON fk_site_id = site_id
WHERE avg_temp >= (SELECT max(avg_temp) FROM derived_daily) - 1e-9
