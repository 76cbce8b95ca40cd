WITH thresholds AS (
    SELECT fk_site_id, list(avg_temp ORDER BY avg_temp)[(9 * count(*) + 9) // 10] AS threshold
    FROM site_days
    GROUP BY fk_site_id
), warm AS (
    SELECT *,
        observation_date - (row_number() OVER (PARTITION BY fk_site_id ORDER BY observation_date))::INT AS island
    FROM site_days JOIN thresholds USING (fk_site_id)
    WHERE avg_temp >= threshold
)
SELECT fk_site_id, min(observation_date) AS start_date, max(observation_date) AS end_date, count(*) AS n_days,
    threshold, max(avg_temp) AS peak_temp
FROM warm
GROUP BY fk_site_id, threshold, island
HAVING count(*) >= 3
