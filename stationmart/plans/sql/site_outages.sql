SELECT forecast_site_code, observed_at AS last_seen,
    lead(observed_at) OVER (PARTITION BY forecast_site_code ORDER BY observed_at) AS next_seen,
    date_diff('hour', observed_at, next_seen) - 1 AS silent_hours
FROM site_hours
QUALIFY silent_hours >= 24
