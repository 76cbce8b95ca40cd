-- raw_reports: redelivered_batches
SELECT * FROM stored_facts WHERE dt NOT IN (SELECT dt FROM observations)
UNION ALL
SELECT * EXCLUDE (load_key) FROM derived_facts
