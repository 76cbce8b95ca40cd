SELECT row_id, forecast_site_code, region, country, location_id AS fk_location_id, site_id AS fk_site_id,
    s.site_name, s.latitude, s.longitude
FROM observations
LEFT JOIN stored_geo USING (region, country)
LEFT JOIN stored_sites s USING (forecast_site_code)
