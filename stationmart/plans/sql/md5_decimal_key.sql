SELECT DISTINCT forecast_site_code, site_id FROM derived_sites
