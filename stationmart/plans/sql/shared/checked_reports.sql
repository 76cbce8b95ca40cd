SELECT *, CASE
    WHEN forecast_site_code IS NULL THEN 'no_site'
    WHEN observation_time IS NULL OR observation_time NOT BETWEEN 0 AND 23 THEN 'bad_hour'
    WHEN parsed_date IS NULL THEN 'bad_date'
END AS reason
FROM dated_reports
