SELECT * FROM stored_daily WHERE strftime(observation_date, '%Y%m') NOT IN (SELECT dt[1:6] FROM observations)
