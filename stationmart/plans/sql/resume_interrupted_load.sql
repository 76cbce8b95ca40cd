SELECT * EXCLUDE (load_key) FROM loaded_site_days
