-- raw_reports: csv_reports
SELECT * EXCLUDE (load_key) FROM derived_daily
