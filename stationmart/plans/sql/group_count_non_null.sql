SELECT row_id, day_night, count_temp FROM cleaned_reports
