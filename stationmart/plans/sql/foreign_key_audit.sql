WITH both_tables AS (
    SELECT 'stored_facts' AS table_name, observation_date, fk_location_id, fk_site_id FROM stored_facts
    UNION ALL
    SELECT 'stored_daily', observation_date, fk_location_id, fk_site_id FROM stored_daily
), used AS (
    SELECT table_name, observation_date, 'fk_location_id' AS key_column, fk_location_id AS id,
        fk_location_id IS NOT NULL AND fk_location_id NOT IN (SELECT location_id FROM stored_geo) AS orphan
    FROM both_tables
    UNION ALL
    SELECT table_name, observation_date, 'fk_site_id', fk_site_id,
        fk_site_id NOT IN (SELECT site_id FROM stored_sites)
    FROM both_tables
)
SELECT table_name, key_column, strftime(observation_date, '%Y-%m') AS obs_month, count(*) AS n_rows,
    count(*) - count(id) AS null_rows, count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT id) FILTER (orphan) AS orphan_keys
FROM used
GROUP BY ALL
