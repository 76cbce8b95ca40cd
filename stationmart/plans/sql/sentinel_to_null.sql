SELECT row_id, screen_temperature, nullif(nullif(screen_temperature, -99), 'NaN') AS reading FROM observations
