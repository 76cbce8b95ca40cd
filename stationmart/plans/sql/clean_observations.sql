SELECT row_id, dt, forecast_site_code, hour_label AS observation_time, observation_date,
    wind_direction, wind_speed, wind_gust, visibility, screen_temperature, pressure, significant_weather_code,
    trimmed_name AS site_name, latitude, longitude, region, country, day_night, avg_temp, count_temp
FROM cleaned_reports
