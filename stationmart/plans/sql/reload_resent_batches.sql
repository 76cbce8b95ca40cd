-- raw_reports: both_deliveries
SELECT * EXCLUDE (load_key)
FROM loaded_site_days
WHERE load_key IN (SELECT max(load_key) FROM both_deliveries GROUP BY dt)
