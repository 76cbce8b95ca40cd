SELECT *, line_id AS row_id, dt AS load_key,
    row_number() OVER (ORDER BY nullif(nullif(screen_temperature, -99), 'NaN') NULLS FIRST, line_id) AS tie
FROM parsed_lines
WHERE status = 'good'
