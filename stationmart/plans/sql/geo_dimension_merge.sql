-- raw_reports: both_deliveries
SELECT * EXCLUDE (first_load), first_load[1]::INT AS load_no FROM derived_geo
