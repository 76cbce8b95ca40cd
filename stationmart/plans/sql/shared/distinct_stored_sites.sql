SELECT DISTINCT * REPLACE (nullif(latitude, 'NaN') AS latitude, nullif(longitude, 'NaN') AS longitude)
FROM stored_sites
