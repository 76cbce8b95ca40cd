SELECT row_id, hour_label FROM valid_reports
