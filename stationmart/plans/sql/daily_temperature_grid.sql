WITH placed AS (
    SELECT site_id AS fk_site_id, latitude, longitude
    FROM stored_sites
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY latitude DESC, longitude DESC) = 1
), near AS (
    SELECT fk_site_id, north / 2 AS grid_latitude, east / 2 AS grid_longitude, round(2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(grid_latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(grid_latitude)) * pow(sin(radians(grid_longitude - longitude) / 2), 2)
    ))), 6) AS km
    FROM placed JOIN range(-180, 181) n(north) ON abs(north / 2 - latitude) < 1, range(-360, 360) e(east)
)
SELECT observation_date, grid_latitude, grid_longitude, count(*) AS n_sites, min(km) AS nearest_km,
    sum(avg_temp / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS grid_temp
FROM site_days JOIN near USING (fk_site_id)
WHERE km <= 100
GROUP BY ALL
