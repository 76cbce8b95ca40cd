SELECT fk_site_id, observation_date, avg_temp, observation_time,
    wind_direction, wind_speed, wind_gust, visibility, screen_temperature, pressure, significant_weather_code
FROM stored_facts JOIN (
    SELECT * FROM site_days
    QUALIFY avg_temp = max(avg_temp) OVER (PARTITION BY fk_site_id, strftime(observation_date, '%Y-%m'))
) USING (fk_site_id, observation_date)
