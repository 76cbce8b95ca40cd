WITH d AS (
    SELECT forecast_site_code, obs_month, observation_date, count(*) AS n,
        count(DISTINCT observation_time) AS reported,
        count(DISTINCT observation_time) FILTER (screen_temperature IS NOT NULL) AS valued,
        count(DISTINCT observation_time) FILTER (screen_temperature IS NOT NULL AND day_night = 'D') AS by_day
    FROM valid_reports
    GROUP BY ALL
)
SELECT forecast_site_code, obs_month, count(*) AS days_reported, sum(reported)::BIGINT AS hours_reported,
    sum(valued)::BIGINT AS hours_with_reading, count(*) FILTER (by_day = 9) AS full_days,
    sum(n - reported)::BIGINT AS surplus_rows,
    sum(valued) / (24 * day(last_day(min(observation_date)))) AS completeness
FROM d
GROUP BY ALL
