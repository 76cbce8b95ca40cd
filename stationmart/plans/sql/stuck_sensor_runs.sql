SELECT forecast_site_code, min(observed_at) AS run_start, max(observed_at) AS run_end, count(*) AS n_hours,
    temperature
FROM (
    SELECT *, observed_at
        - to_hours(row_number() OVER (PARTITION BY forecast_site_code, temperature ORDER BY observed_at)) AS island
    FROM site_hours
    WHERE temperature IS NOT NULL
)
GROUP BY forecast_site_code, temperature, island
HAVING count(*) >= 6
