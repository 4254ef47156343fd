SELECT publisher_id, later.report_date, crop, crop_season, activity, state, earlier.progress_pct AS first_pct,
       later.prev_week_pct AS revised_pct, round(revised_pct - first_pct, 6) AS revision
FROM published_progress later JOIN {readings} earlier USING (publisher_id, crop, crop_season, activity, state)
WHERE earlier.report_date = later.report_date - 7 AND revised_pct BETWEEN 0 AND 1 AND revision <> 0
