WITH steps AS (
    SELECT *, row_number() OVER in_time AS place, lag(report_date) OVER in_time AS from_date,
           lag(progress_pct) OVER in_time AS from_pct
    FROM {readings}
    WHERE activity = 'planting' AND NOT is_total
    WINDOW in_time AS (PARTITION BY publisher_id, crop, crop_season, activity, state ORDER BY report_date)
), stalled AS (
    SELECT *, place - row_number() OVER (PARTITION BY publisher_id, crop, crop_season, state ORDER BY place) AS run
    FROM steps
    WHERE report_date - from_date <= 10 AND from_pct BETWEEN 0.05 AND 0.9 AND round(progress_pct - from_pct, 6) < 0.02
)
SELECT publisher_id, crop, crop_season, state, min(from_date) AS start_date, max(report_date) AS end_date,
       count(*)::INT AS steps, arg_min(from_pct, place) AS start_pct, arg_max(progress_pct, place) AS end_pct
FROM stalled
GROUP BY publisher_id, crop, crop_season, state, run
HAVING count(*) >= 2
