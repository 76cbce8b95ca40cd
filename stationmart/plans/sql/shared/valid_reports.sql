SELECT * REPLACE (
        parsed_date AS observation_date,
        nullif(nullif(screen_temperature, -99), 'NaN') AS screen_temperature,
        nullif(latitude, 'NaN') AS latitude,
        nullif(longitude, 'NaN') AS longitude
    ),
    left(site_name, greatest(length(site_name) - length(forecast_site_code::VARCHAR) - 3, 0)) AS trimmed_name,
    printf('%02d:00', observation_time) AS hour_label,
    CASE WHEN observation_time BETWEEN 8 AND 16 THEN 'D' ELSE 'N' END AS day_night,
    strftime(parsed_date, '%Y-%m') AS obs_month,
    parsed_date + to_hours(observation_time) AS observed_at
FROM dated_reports
WHERE forecast_site_code IS NOT NULL AND observation_time BETWEEN 0 AND 23 AND parsed_date IS NOT NULL
