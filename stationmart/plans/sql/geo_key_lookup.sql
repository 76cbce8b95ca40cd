SELECT row_id, region, country, location_id AS fk_location_id
FROM observations LEFT JOIN stored_geo USING (region, country)
