WITH v AS (
    SELECT fk_location_id, fk_site_id, observation_date, max(avg_temp) AS own
    FROM stored_daily
    WHERE NOT isnan(avg_temp)
    GROUP BY ALL
)
SELECT *, avg(own) OVER (
    PARTITION BY fk_location_id, observation_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
) AS peer_mean
FROM v
QUALIFY peer_mean IS NOT NULL
