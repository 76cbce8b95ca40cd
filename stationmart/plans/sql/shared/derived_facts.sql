SELECT load_key, dt, observation_date, hour_label AS observation_time,
    wind_direction, wind_speed, wind_gust, visibility, screen_temperature, pressure, significant_weather_code,
    location_id AS fk_location_id, site_id AS fk_site_id
FROM cleaned_reports
LEFT JOIN derived_geo USING (region, country)
JOIN derived_sites s USING (forecast_site_code)
WHERE s.first_load <= load_key
