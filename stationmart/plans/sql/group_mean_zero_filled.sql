SELECT row_id, day_night, avg_temp FROM cleaned_reports
