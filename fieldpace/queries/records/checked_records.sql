-- Each parsed record with one flag per rule that it breaks.
SELECT *, crop NOT IN (SELECT crop FROM crop_labels) AS unknown_crop,
       activity NOT IN ('planting', 'harvest') AS unknown_activity,
       coalesce(progress_pct, 0) NOT BETWEEN 0 AND 1 AS progress_range,
       coalesce(prev_week_pct, 0) NOT BETWEEN 0 AND 1 AS prev_week_range,
       coalesce(prev_year_pct, 0) NOT BETWEEN 0 AND 1 AS prev_year_range,
       NOT is_total AND length(coalesce(state_code, '')) <> 2 AS state_code_length
FROM parsed_records
