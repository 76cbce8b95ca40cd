SELECT row_id, region, country FROM cleaned_reports
