WITH loads AS (
    FROM parsed_records
    QUALIFY row_number() OVER (PARTITION BY publisher_id, report_date, crop, crop_season, activity, state, loaded_at
                               ORDER BY string_split(path, '/'), row_idx) = 1
), starts AS (
    FROM loads
    WINDOW by_load AS (PARTITION BY publisher_id, report_date, crop, crop_season, activity, state ORDER BY loaded_at)
    QUALIFY row_number() OVER by_load = 1 OR progress_pct IS DISTINCT FROM lag(progress_pct) OVER by_load
)
SELECT publisher_id, report_date, crop, crop_season, activity, state, (row_number() OVER in_time)::INT AS version,
       progress_pct, path, loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY publisher_id, report_date, crop, crop_season, activity, state ORDER BY loaded_at)
