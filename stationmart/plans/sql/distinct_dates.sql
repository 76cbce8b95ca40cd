SELECT DISTINCT dt, observation_date FROM valid_reports
