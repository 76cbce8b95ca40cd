SELECT row_id, region, country FROM valid_reports WHERE region IS NOT NULL AND country IS NOT NULL
