SELECT * EXCLUDE (line_id, is_header, status) FROM parsed_lines WHERE status = 'good'
