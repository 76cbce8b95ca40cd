SELECT * EXCLUDE (load_key) FROM derived_daily
