WITH spans AS (
    SELECT *, date_diff('hour', observed_at, lead(observed_at) OVER w) AS apart,
        lead(temperature) OVER w AS next_temp
    FROM site_hours
    WHERE temperature IS NOT NULL
    WINDOW w AS (PARTITION BY forecast_site_code ORDER BY observed_at)
)
SELECT forecast_site_code, observed_at, temperature, false AS interpolated FROM spans
UNION ALL
SELECT forecast_site_code, observed_at + to_hours(i), temperature + (next_temp - temperature) * i / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS i FROM spans WHERE apart <= 6)
