WITH splits AS (
    SELECT fk_location_id, fk_site_id, observation_date AS shift_date, row_number() OVER w - 1 AS k,
        count(*) OVER (PARTITION BY fk_location_id, fk_site_id) AS n_days,
        avg(own - peer_mean) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            - avg(own - peer_mean) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS shift
    FROM peer_days
    WINDOW w AS (PARTITION BY fk_location_id, fk_site_id ORDER BY observation_date)
), best AS (
    SELECT fk_location_id, fk_site_id, n_days, shift_date, shift,
        abs(shift) * sqrt(k * (n_days - k) / n_days) AS score
    FROM splits
    WHERE k >= 10 AND n_days - k >= 10
    QUALIFY max(score) OVER (PARTITION BY fk_location_id, fk_site_id) - score <= 1e-9
)
SELECT * FROM best QUALIFY shift_date = min(shift_date) OVER (PARTITION BY fk_location_id, fk_site_id)
