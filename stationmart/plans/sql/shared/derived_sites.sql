SELECT forecast_site_code, trimmed_name AS site_name, latitude, longitude,
    ((('0x' || md5(forecast_site_code::VARCHAR)[1:16])::UBIGINT::UHUGEINT << 64)
        + ('0x' || md5(forecast_site_code::VARCHAR)[17:32])::UBIGINT::UHUGEINT)::VARCHAR AS site_id,
    min(load_key) AS first_load
FROM valid_reports
GROUP BY forecast_site_code, trimmed_name, latitude, longitude
