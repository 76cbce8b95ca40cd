SELECT observation_date, avg_temp, temperature, region, country, forecast_site_code, site_name, latitude, longitude
FROM stored_daily
LEFT JOIN stored_geo ON fk_location_id = location_id
LEFT JOIN stored_sites ON fk_site_id = site_id
