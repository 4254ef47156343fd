WITH ends AS (
    SELECT publisher_id, crop, crop_season, activity, state, max(report_date) AS last_date,
           max(progress_pct) FILTER (progress_pct BETWEEN 0 AND 1) AS reached_pct
    FROM {rejoined_series}
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, ((SELECT max(report_date) FROM published_progress p WHERE p.publisher_id = ends.publisher_id)
           - last_date)::INT AS silent_days
FROM ends
WHERE reached_pct < 0.9 AND silent_days > 10
