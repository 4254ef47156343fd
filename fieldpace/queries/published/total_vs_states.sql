SELECT publisher_id, report_date, crop, crop_season, activity, t.state, t.progress_pct AS total_pct,
       count(s.progress_pct) AS states, min(s.progress_pct) AS min_pct, max(s.progress_pct) AS max_pct,
       avg(s.progress_pct) AS mean_pct, coalesce(total_pct < min_pct OR total_pct > max_pct, false) AS outside
FROM (FROM {readings} WHERE is_total) t
LEFT JOIN (FROM {readings} WHERE NOT is_total) s USING (publisher_id, report_date, crop, crop_season, activity)
GROUP BY publisher_id, report_date, crop, crop_season, activity, t.state, t.progress_pct
