SELECT forecast_site_code, observed_at, row_id, trimmed_name AS site_name, latitude, longitude
FROM valid_reports
WHERE trimmed_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
