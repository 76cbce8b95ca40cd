SELECT dt AS batch_id, forecast_site_code, observation_date, observation_time,
    wind_direction, wind_speed, wind_gust, visibility, screen_temperature, pressure, significant_weather_code
FROM valid_reports
