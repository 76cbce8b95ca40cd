SELECT row_id, coalesce(screen_temperature, 0) AS screen_temperature FROM valid_reports
