SELECT publisher_id, crop, activity, state, report_date, crop_season, progress_pct, path
FROM parsed_records
WHERE progress_pct BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY publisher_id, crop, activity, state
                           ORDER BY report_date DESC, string_split(path, '/'), row_idx) = 1
