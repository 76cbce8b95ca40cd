WITH f AS (
    SELECT fk_site_id, observation_date,
        CASE WHEN count(fk_location_id) > 0 THEN sum(nullif(screen_temperature, 'NaN')) / count(*) END AS fact_mean
    FROM stored_facts
    WHERE regexp_full_match(observation_time, '(0[89]|1[0-6]):00')
    GROUP BY fk_site_id, observation_date
), compared AS (
    SELECT fk_site_id, observation_date,
        CASE
            WHEN fact_mean IS NOT NULL AND count(avg_temp) = 0 THEN 'missing'
            WHEN fact_mean IS NULL AND count(avg_temp) > 0 THEN 'unexpected'
            WHEN bool_or(isnan(avg_temp) OR abs(avg_temp - fact_mean) > 1e-6) THEN 'differs'
        END AS finding,
        fact_mean, count(avg_temp) AS stored_rows,
        min(nullif(avg_temp, 'NaN')) AS stored_min, max(nullif(avg_temp, 'NaN')) AS stored_max
    FROM f FULL JOIN stored_daily USING (fk_site_id, observation_date)
    WHERE observation_date IN (SELECT observation_date FROM stored_facts)
    GROUP BY fk_site_id, observation_date, fact_mean
)
SELECT * FROM compared WHERE finding IS NOT NULL
