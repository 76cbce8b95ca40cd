SELECT *, dt AS load_key, row_id AS tie FROM observations
