SELECT *, 'kept' AS action FROM published_progress
UNION ALL
SELECT publisher_id, report_date, week_start, week_end, crop, crop_season, activity, state, state_code, is_total,
       progress_pct, prev_week_pct, prev_year_pct, five_year_avg_pct, source_file, 'inserted'
FROM {checked_records}
ANTI JOIN published_progress USING (publisher_id, report_date, crop, crop_season, activity, state)
WHERE NOT (unknown_crop OR unknown_activity OR progress_range OR prev_week_range
           OR prev_year_range OR state_code_length)
QUALIFY row_number() OVER (PARTITION BY publisher_id, report_date, crop, crop_season, activity, state
                           ORDER BY string_split(path, '/'), row_idx) = 1
