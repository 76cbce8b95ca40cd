SELECT *, false AS is_new FROM stored_geo
UNION
SELECT *, true FROM (SELECT * EXCLUDE (first_load) FROM derived_geo EXCEPT SELECT * FROM stored_geo)
