SELECT row_id, dt, forecast_site_code, observation_time, observation_date,
    wind_direction, wind_speed, wind_gust, visibility, screen_temperature, pressure, significant_weather_code,
    site_name, latitude, longitude, region, country
FROM valid_reports
