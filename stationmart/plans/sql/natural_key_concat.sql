SELECT DISTINCT region, country, region || country AS natural_key FROM valid_reports
