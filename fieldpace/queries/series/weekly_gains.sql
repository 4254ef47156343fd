SELECT publisher_id, report_date, crop, crop_season, activity, state, progress_pct,
       (report_date - lag(report_date) OVER in_time)::INT AS days,
       round(progress_pct - lag(progress_pct) OVER in_time, 6) AS gain, gain * 7 / days AS weekly_rate,
       max(progress_pct) OVER in_time > progress_pct AS below_peak
FROM {readings}
WINDOW in_time AS (PARTITION BY publisher_id, crop, crop_season, activity, state ORDER BY report_date)
