-- The isotonic fit at a reading is the greatest, over starts up to it, of the least mean over ends from it on.
WITH sums AS (
    SELECT publisher_id, report_date, crop, crop_season, activity, state, progress_pct,
           row_number() OVER in_time AS place, sum(progress_pct) OVER in_time AS running
    FROM {readings}
    WINDOW in_time AS (PARTITION BY publisher_id, crop, crop_season, activity, state ORDER BY report_date)
), lowest AS (
    SELECT b.*, min((b.running - a.running + a.progress_pct) / (b.place - a.place + 1))
                    OVER (PARTITION BY publisher_id, crop, crop_season, activity, state, a.place
                          ORDER BY b.place DESC) AS mean
    FROM sums a JOIN sums b USING (publisher_id, crop, crop_season, activity, state)
    WHERE a.place <= b.place
)
SELECT publisher_id, report_date, crop, crop_season, activity, state, progress_pct, max(mean) AS repaired_pct
FROM lowest
GROUP BY ALL
