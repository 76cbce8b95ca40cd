WITH usual AS (
    SELECT load_key, region, country AS usual_country
    FROM valid_reports
    WHERE region IS NOT NULL AND country IS NOT NULL
    GROUP BY load_key, region, country
    QUALIFY row_number() OVER (PARTITION BY load_key, region ORDER BY count(*) DESC, country) = 1
), filled AS (
    SELECT * REPLACE (
        coalesce(country, usual_country) AS country,
        coalesce(screen_temperature, (lag(screen_temperature) OVER w + lead(screen_temperature) OVER w) / 2)
            AS screen_temperature
    )
    FROM valid_reports LEFT JOIN usual USING (load_key, region)
    WINDOW w AS (PARTITION BY load_key ORDER BY forecast_site_code, observation_date, observation_time, tie)
)
SELECT *, sum(screen_temperature) OVER g / count(*) OVER g AS avg_temp, count(screen_temperature) OVER g AS count_temp
FROM filled
WINDOW g AS (PARTITION BY load_key, forecast_site_code, observation_date, day_night)
