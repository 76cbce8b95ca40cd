WITH RECURSIVE reach(code, reached) AS (
    SELECT forecast_site_code, forecast_site_code FROM site_positions
    UNION
    SELECT code, other_code FROM reach JOIN site_distances ON forecast_site_code = reached WHERE distance_km <= 2
)
SELECT code AS forecast_site_code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY code
