SELECT * FROM distinct_stored_sites UNION SELECT * EXCLUDE (first_load) FROM derived_sites
