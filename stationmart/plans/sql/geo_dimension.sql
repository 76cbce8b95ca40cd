SELECT * RENAME (first_load AS first_dt) FROM derived_geo
