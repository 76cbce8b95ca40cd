SELECT fk_location_id, fk_site_id, count(*) AS n_days, avg(own - peer_mean) AS bias,
    CASE WHEN count(*) >= 3 AND max(own) - min(own) >= 1e-9 AND max(peer_mean) - min(peer_mean) >= 1e-9
        THEN corr(own, peer_mean)
    END AS correlation
FROM peer_days
GROUP BY fk_location_id, fk_site_id
