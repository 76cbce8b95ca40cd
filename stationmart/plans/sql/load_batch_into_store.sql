-- raw_reports: earliest_batch
WITH geo AS (
    SELECT * FROM stored_geo UNION SELECT * EXCLUDE (first_load) FROM derived_geo
), sites AS (
    SELECT * FROM distinct_stored_sites UNION SELECT * EXCLUDE (first_load) FROM derived_sites
)
SELECT * FROM stored_facts WHERE dt NOT IN (SELECT dt FROM earliest_batch)
UNION ALL
SELECT dt, observation_date, hour_label,
    wind_direction, wind_speed, wind_gust, visibility, screen_temperature, pressure, significant_weather_code,
    location_id, site_id
FROM cleaned_reports LEFT JOIN geo USING (region, country) JOIN sites USING (forecast_site_code)
