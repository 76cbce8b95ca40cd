-- raw_reports: earliest_batch
SELECT * EXCLUDE (load_key) FROM derived_daily
