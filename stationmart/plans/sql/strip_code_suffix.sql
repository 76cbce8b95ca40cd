SELECT DISTINCT forecast_site_code, site_name, CASE WHEN forecast_site_code IS NOT NULL
    THEN left(site_name, greatest(length(site_name) - length(forecast_site_code::VARCHAR) - 3, 0))
END AS trimmed_name
FROM observations
