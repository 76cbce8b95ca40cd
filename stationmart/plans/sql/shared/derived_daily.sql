WITH last_of_hour AS (
    SELECT *
    FROM cleaned_reports
    JOIN derived_geo USING (region, country)
    JOIN (SELECT DISTINCT forecast_site_code, site_id FROM derived_sites) USING (forecast_site_code)
    WHERE day_night = 'D' AND avg_temp IS NOT NULL
    QUALIFY tie = max(tie) OVER (PARTITION BY load_key, location_id, site_id, observed_at)
)
SELECT load_key, dt, location_id AS fk_location_id, site_id AS fk_site_id, observation_date,
    max(avg_temp) AS avg_temp,
    list({hour_label: hour_label, reading: screen_temperature} ORDER BY hour_label) AS temperature
FROM last_of_hour
GROUP BY ALL
