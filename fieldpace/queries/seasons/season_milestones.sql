SELECT publisher_id, crop, crop_season, activity, state, count(*) AS readings,
       min(report_date) FILTER (progress_pct >= 0.1) AS date_10,
       min(report_date) FILTER (progress_pct >= 0.25) AS date_25,
       min(report_date) FILTER (progress_pct >= 0.5) AS date_50,
       min(report_date) FILTER (progress_pct >= 0.75) AS date_75,
       min(report_date) FILTER (progress_pct >= 0.9) AS date_90,
       (date_90 - date_10)::INT AS duration_days
FROM {readings}
WHERE NOT is_total
GROUP BY publisher_id, crop, crop_season, activity, state
