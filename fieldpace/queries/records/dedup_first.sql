SELECT * EXCLUDE (loaded_at)
FROM parsed_records
QUALIFY row_number() OVER (PARTITION BY publisher_id, report_date, crop, crop_season, activity, state
                           ORDER BY string_split(path, '/'), row_idx) = 1
