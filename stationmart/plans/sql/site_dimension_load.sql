SELECT *, false AS is_new FROM distinct_stored_sites
UNION
SELECT *, true FROM (SELECT * EXCLUDE (first_load) FROM derived_sites EXCEPT SELECT * FROM distinct_stored_sites)
