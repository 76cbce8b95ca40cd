WITH resent AS (
    SELECT row_id, forecast_site_code,
        try_cast(left(observation_date, 10) AS DATE) + to_hours(observation_time) AS observed_at
    FROM resent_observations
    WHERE forecast_site_code IS NOT NULL AND observation_time BETWEEN 0 AND 23
        AND regexp_full_match(observation_date, '(?s)\d{4}-\d\d-\d\d.{9}') AND observation_date NOT LIKE '0000%'
)
SELECT row_id, r.forecast_site_code, observed_at, version_no, valid_from, site_name, latitude, longitude
FROM resent r
LEFT JOIN site_versions v ON r.forecast_site_code = v.forecast_site_code
    AND valid_from <= observed_at AND observed_at < coalesce(valid_to, 'infinity')
WHERE observed_at IS NOT NULL
