SELECT forecast_site_code, arg_max(latitude, row_id) AS latitude, arg_max(longitude, row_id) AS longitude
FROM observations
WHERE forecast_site_code IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
