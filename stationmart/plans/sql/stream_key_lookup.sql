SELECT row_id, observation_date, hour_label AS observation_time, screen_temperature,
    location_id AS fk_location_id, site_id AS fk_site_id,
    location_id IS NOT NULL AND site_id IS NOT NULL AS resolved
FROM valid_reports
LEFT JOIN stored_geo USING (region, country)
LEFT JOIN (SELECT forecast_site_code, min(site_id) AS site_id FROM stored_sites GROUP BY ALL)
    USING (forecast_site_code)
