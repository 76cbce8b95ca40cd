SELECT row_id, row_number() OVER (
        ORDER BY forecast_site_code NULLS LAST, observation_date NULLS LAST, observation_time NULLS LAST, row_id
    ) AS sort_position,
    forecast_site_code, observation_date, observation_time
FROM observations
