SELECT publisher_id, crop, crop_season, state, report_date AS peak_date,
       round(progress_pct - prev_week_pct, 6) AS peak_gain, progress_pct
FROM {readings}
WHERE activity = 'harvest' AND NOT is_total AND prev_week_pct BETWEEN 0 AND 1 AND peak_gain > 0
QUALIFY row_number() OVER (PARTITION BY publisher_id, crop, crop_season, state ORDER BY peak_gain DESC, report_date) = 1
