SELECT publisher_id, report_date, crop, crop_season, activity, state, progress_pct,
       round(progress_pct - five_year_avg_pct, 6) AS gap,
       CASE WHEN gap <= -0.1 THEN 'behind' WHEN gap >= 0.1 THEN 'ahead' ELSE 'on_pace' END AS pace,
       CASE WHEN prev_year_pct BETWEEN 0 AND 1 THEN round(progress_pct - prev_year_pct, 6) END AS year_gap,
       rank() OVER (PARTITION BY publisher_id, report_date, crop, crop_season, activity ORDER BY gap)::INT AS lag_rank
FROM {readings}
WHERE NOT is_total AND five_year_avg_pct BETWEEN 0 AND 1
