WITH hours AS (
    SELECT fk_location_id, fk_site_id, observation_date, fact_mean, observation_time,
        max(nullif(screen_temperature, 'NaN')) AS reading
    FROM stored_facts JOIN aggregate_findings USING (fk_site_id, observation_date)
    WHERE finding <> 'unexpected' AND fk_location_id IS NOT NULL
        AND regexp_full_match(observation_time, '(0[89]|1[0-6]):00')
    GROUP BY ALL
)
SELECT *, false AS rebuilt FROM stored_daily ANTI JOIN aggregate_findings USING (fk_site_id, observation_date)
UNION ALL
SELECT fk_location_id, fk_site_id, observation_date, fact_mean,
    list({'hour_label': observation_time, 'reading': reading} ORDER BY observation_time), true
FROM hours
GROUP BY fk_location_id, fk_site_id, observation_date, fact_mean
