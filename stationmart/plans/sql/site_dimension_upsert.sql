WITH latest AS (
    SELECT forecast_site_code, site_name, latitude, longitude, true AS reported
    FROM described_reports
    QUALIFY row_number() OVER (PARTITION BY forecast_site_code ORDER BY observed_at DESC, row_id DESC) = 1
), kept AS (
    SELECT forecast_site_code, site_name, latitude, longitude, false AS reported
    FROM distinct_stored_sites ANTI JOIN latest USING (forecast_site_code)
    WHERE forecast_site_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY forecast_site_code
        ORDER BY site_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST
    ) = 1
)
SELECT forecast_site_code, c.site_name, c.latitude, c.longitude,
    coalesce(min(s.site_id), ((('0x' || md5(forecast_site_code::VARCHAR)[1:16])::UBIGINT::UHUGEINT << 64)
        + ('0x' || md5(forecast_site_code::VARCHAR)[17:32])::UBIGINT::UHUGEINT)::VARCHAR) AS site_id,
    CASE
        WHEN count(s.site_id) = 0 THEN 'inserted'
        WHEN NOT reported THEN 'kept'
        WHEN bool_and(coalesce(
            s.site_name = c.site_name AND s.latitude = c.latitude AND s.longitude = c.longitude, false
        )) THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM (SELECT * FROM latest UNION ALL SELECT * FROM kept) c
LEFT JOIN stored_sites s USING (forecast_site_code)
GROUP BY forecast_site_code, c.site_name, c.latitude, c.longitude, reported
