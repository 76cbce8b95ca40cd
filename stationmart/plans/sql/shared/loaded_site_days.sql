WITH f AS (
    SELECT load_key, dt, fk_site_id, observation_date, count(*) AS fact_rows, max(screen_temperature) AS max_temp
    FROM derived_facts
    GROUP BY ALL
), d AS (
    SELECT load_key, fk_site_id, observation_date, count(*) AS n, max(avg_temp) AS avg_temp
    FROM derived_daily
    GROUP BY ALL
)
SELECT f.*, coalesce(n, 0) AS aggregate_rows, avg_temp
FROM f LEFT JOIN d USING (load_key, fk_site_id, observation_date)
