SELECT dt, file_name, arg_min(coalesce(is_header, false), line_id) AS header_ok, count(*) AS n_lines,
    count(*) FILTER (status = 'skipped') AS skipped_lines,
    count(*) FILTER (status = 'wrong_shape') AS wrong_shape_lines,
    count(*) FILTER (status = 'bad_number') AS bad_number_lines,
    count(*) FILTER (status = 'good') AS good_lines
FROM parsed_lines
GROUP BY ALL
