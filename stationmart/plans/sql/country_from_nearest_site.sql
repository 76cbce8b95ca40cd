WITH own AS (
    SELECT forecast_site_code, country
    FROM observations
    WHERE country IS NOT NULL
    GROUP BY forecast_site_code, country
    QUALIFY row_number() OVER (PARTITION BY forecast_site_code ORDER BY count(*) DESC, country) = 1
), donors AS (
    SELECT d.forecast_site_code, other_code AS donor_code, country, distance_km
    FROM site_distances d JOIN own ON own.forecast_site_code = other_code
    QUALIFY row_number() OVER (PARTITION BY d.forecast_site_code ORDER BY distance_km, other_code) = 1
)
SELECT forecast_site_code, donor_code, country, distance_km
FROM site_positions ANTI JOIN own USING (forecast_site_code) LEFT JOIN donors USING (forecast_site_code)
