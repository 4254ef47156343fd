SELECT publisher_id, crop, crop_season, activity, state, report_date AS last_before,
       lead(report_date) OVER in_time AS first_after, (first_after - last_before)::INT AS gap_days,
       ((gap_days + 3) // 7 - 1)::INT AS missing_weeks
FROM published_progress
WINDOW in_time AS (PARTITION BY publisher_id, crop, crop_season, activity, state ORDER BY report_date)
QUALIFY gap_days > 10
