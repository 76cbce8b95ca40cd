SELECT 'geo_location' AS dimension_name, location_id AS surrogate_key, count(*) AS dimension_rows,
    (SELECT count(*) FROM stored_facts WHERE fk_location_id = location_id) AS fact_rows
FROM stored_geo GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'site', site_id, count(*), (SELECT count(*) FROM stored_facts WHERE fk_site_id = site_id)
FROM stored_sites GROUP BY site_id HAVING count(*) > 1
