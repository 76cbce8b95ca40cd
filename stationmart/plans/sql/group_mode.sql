SELECT region, country, count(*) AS mode_rows
FROM valid_reports
WHERE region IS NOT NULL AND country IS NOT NULL
GROUP BY region, country
QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, country) = 1
