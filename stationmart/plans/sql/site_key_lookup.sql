SELECT row_id, forecast_site_code, s.site_name, s.latitude, s.longitude, site_id AS fk_site_id
FROM observations LEFT JOIN stored_sites s USING (forecast_site_code)
