WITH codes AS (
    SELECT fk_site_id, observation_date, significant_weather_code AS prevailing_code
    FROM stored_facts
    WHERE significant_weather_code <> -99
    GROUP BY fk_site_id, observation_date, significant_weather_code
    QUALIFY row_number() OVER (PARTITION BY fk_site_id, observation_date ORDER BY count(*) DESC, prevailing_code) = 1
)
SELECT fk_site_id, observation_date, count(*) AS n_rows,
    min(nullif(nullif(screen_temperature, -99), 'NaN')) AS min_temp,
    max(nullif(nullif(screen_temperature, -99), 'NaN')) AS max_temp,
    max(nullif(wind_gust, -99)) AS max_gust, min(nullif(visibility, -99)) AS min_visibility,
    avg(nullif(wind_speed, -99)) AS mean_wind_speed, avg(nullif(pressure, -99)) AS mean_pressure, prevailing_code
FROM stored_facts LEFT JOIN codes USING (fk_site_id, observation_date)
GROUP BY ALL
