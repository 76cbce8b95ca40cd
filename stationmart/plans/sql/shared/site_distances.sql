-- Every pair by the haversine formula: the brute force that the Spark jobs must agree with, for small data only.
SELECT a.forecast_site_code, b.forecast_site_code AS other_code, round(2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
))), 6) AS distance_km
FROM site_positions a JOIN site_positions b ON a.forecast_site_code <> b.forecast_site_code
