SELECT DISTINCT forecast_site_code, site_name, latitude, longitude FROM valid_reports
