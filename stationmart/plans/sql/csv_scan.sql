SELECT * EXCLUDE (dt, file_name, is_header, status) FROM parsed_lines WHERE status = 'good'
