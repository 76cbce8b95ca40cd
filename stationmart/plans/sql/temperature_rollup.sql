WITH placed AS (
    SELECT country, region, strftime(observation_date, '%Y-%m') AS obs_month, fk_site_id,
        nullif(screen_temperature, 'NaN') AS reading
    FROM stored_facts LEFT JOIN (
        SELECT * FROM stored_geo QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY region, country) = 1
    ) ON fk_location_id = location_id
)
SELECT CASE grouping(country, region, obs_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all'
    END AS rollup_level,
    country, region, obs_month, count(*) AS n_rows, count(DISTINCT fk_site_id) AS n_sites,
    count(reading) AS n_readings, avg(reading) AS mean_temp, min(reading) AS min_temp, max(reading) AS max_temp
FROM placed
GROUP BY ROLLUP (country, region, obs_month)
HAVING count(*) > 0
