SELECT row_id, observation_time, day_night FROM valid_reports
