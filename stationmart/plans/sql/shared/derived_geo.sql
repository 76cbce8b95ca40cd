SELECT region, country,
    ((('0x' || md5(region || country)[1:16])::UBIGINT::UHUGEINT << 64)
        + ('0x' || md5(region || country)[17:32])::UBIGINT::UHUGEINT)::VARCHAR AS location_id,
    min(load_key) AS first_load
FROM valid_reports
WHERE region IS NOT NULL AND country IS NOT NULL
GROUP BY region, country
