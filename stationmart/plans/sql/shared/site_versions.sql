WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY forecast_site_code ORDER BY observed_at, row_id) AS place,
        place - row_number() OVER (
            PARTITION BY forecast_site_code, site_name, latitude, longitude ORDER BY observed_at, row_id
        ) AS island
    FROM described_reports
), runs AS (
    SELECT forecast_site_code, site_name, latitude, longitude, island,
        min(place) AS place, min(observed_at) AS valid_from, count(*) AS n_rows
    FROM islands
    GROUP BY ALL
)
SELECT forecast_site_code, row_number() OVER w AS version_no, site_name, latitude, longitude,
    valid_from, lead(valid_from) OVER w AS valid_to, n_rows
FROM runs
WINDOW w AS (PARTITION BY forecast_site_code ORDER BY place)
