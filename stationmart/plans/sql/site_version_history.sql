SELECT * FROM site_versions
