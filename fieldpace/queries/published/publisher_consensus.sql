SELECT report_date, crop, crop_season, activity, state, count(*) AS publishers, median(progress_pct) AS median_pct,
       min(progress_pct) AS min_pct, max(progress_pct) AS max_pct
FROM {readings}
WHERE NOT is_total
GROUP BY ALL
