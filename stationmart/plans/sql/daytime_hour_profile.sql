WITH entries AS (
    SELECT fk_location_id, strftime(observation_date, '%Y-%m') AS obs_month,
        e.hour_label, nullif(e.reading, 'NaN') AS reading
    FROM (SELECT *, unnest(list_append(temperature, NULL)) AS e FROM stored_daily)
)
SELECT fk_location_id, obs_month,
    count(reading) FILTER (regexp_full_match(hour_label, '(0[89]|1[0-6]):00')) AS n_readings,
    avg(reading) FILTER (hour_label = '08:00') AS t08,
    avg(reading) FILTER (hour_label = '09:00') AS t09,
    avg(reading) FILTER (hour_label = '10:00') AS t10,
    avg(reading) FILTER (hour_label = '11:00') AS t11,
    avg(reading) FILTER (hour_label = '12:00') AS t12,
    avg(reading) FILTER (hour_label = '13:00') AS t13,
    avg(reading) FILTER (hour_label = '14:00') AS t14,
    avg(reading) FILTER (hour_label = '15:00') AS t15,
    avg(reading) FILTER (hour_label = '16:00') AS t16
FROM entries
GROUP BY ALL
