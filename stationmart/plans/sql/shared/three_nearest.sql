SELECT forecast_site_code,
    (row_number() OVER (PARTITION BY forecast_site_code ORDER BY distance_km, other_code))::INT AS neighbor_rank,
    other_code AS neighbor_code, distance_km
FROM site_distances
QUALIFY neighbor_rank <= 3
