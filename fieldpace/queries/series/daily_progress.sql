WITH steps AS (
    SELECT *, lead(report_date) OVER in_time - report_date AS gap, lead(progress_pct) OVER in_time AS next_pct
    FROM {readings}
    WINDOW in_time AS (PARTITION BY publisher_id, crop, crop_season, activity, state ORDER BY report_date)
)
SELECT publisher_id, crop, crop_season, activity, state, report_date AS day, progress_pct, true AS observed FROM steps
UNION ALL
SELECT publisher_id, crop, crop_season, activity, state, report_date + step::INT,
       (progress_pct * (gap - step) + next_pct * step) / gap, false
FROM (SELECT *, unnest(range(1, gap)) AS step FROM steps WHERE gap <= 28)
