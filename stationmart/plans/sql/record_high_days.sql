SELECT *, lag(avg_temp) OVER w AS previous_record, lag(observation_date) OVER w AS previous_date
FROM site_days d
WHERE NOT EXISTS (
    SELECT 1 FROM site_days e
    WHERE e.fk_site_id = d.fk_site_id AND e.observation_date < d.observation_date AND e.avg_temp >= d.avg_temp
)
WINDOW w AS (PARTITION BY fk_site_id ORDER BY observation_date)
