SELECT *, '1' || dt AS load_key, row_id AS tie, false AS resent FROM observations
UNION ALL
SELECT *, '2' || dt, row_id, true FROM resent_observations
