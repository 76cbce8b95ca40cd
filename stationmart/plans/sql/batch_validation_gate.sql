WITH counts AS (
    SELECT dt, count(*) AS n_rows,
        count(*) FILTER (forecast_site_code IS NULL) AS no_site,
        count(*) FILTER (observation_time IS NULL OR observation_time NOT BETWEEN 0 AND 23) AS bad_hour,
        count(*) FILTER (parsed_date IS NULL) AS bad_date,
        count(*) FILTER (site_name IS NULL) AS no_name,
        count(*) FILTER (country IS NOT NULL AND region IS NULL) AS country_without_region,
        count(*) FILTER (reason IS NULL AND strftime(parsed_date, '%Y%m') <> dt[1:6]) AS outside_month,
        count(*) FILTER (reason IS NULL)
            - count(DISTINCT (forecast_site_code, parsed_date, observation_time)) FILTER (reason IS NULL)
            AS repeated_hours
    FROM checked_reports
    GROUP BY dt
)
SELECT *, no_site + bad_hour + bad_date + no_name + country_without_region = 0 AS accepted FROM counts
