-- raw_reports: both_deliveries
WITH last_of_hour AS (
    SELECT * FROM valid_reports
    WHERE dt IN (SELECT dt FROM resent_observations)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY load_key, forecast_site_code, observed_at)
), compared AS (
    SELECT dt, forecast_site_code, observation_date, observation_time,
        CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        CASE WHEN change_kind = 'changed' THEN
            (o.wind_direction IS DISTINCT FROM n.wind_direction)::INT
            + (o.wind_speed IS DISTINCT FROM n.wind_speed)::INT
            + (o.wind_gust IS DISTINCT FROM n.wind_gust)::INT
            + (o.visibility IS DISTINCT FROM n.visibility)::INT
            + (o.screen_temperature IS DISTINCT FROM n.screen_temperature)::INT
            + (o.pressure IS DISTINCT FROM n.pressure)::INT
            + (o.significant_weather_code IS DISTINCT FROM n.significant_weather_code)::INT
        END AS changed_measures,
        o.screen_temperature AS old_temp, n.screen_temperature AS new_temp
    FROM (SELECT * FROM last_of_hour WHERE NOT resent) o
    FULL JOIN (SELECT * FROM last_of_hour WHERE resent) n
        USING (dt, forecast_site_code, observation_date, observation_time)
)
SELECT * FROM compared WHERE changed_measures IS DISTINCT FROM 0
