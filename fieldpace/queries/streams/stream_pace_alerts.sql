SELECT publisher_id, crop, crop_season, activity, state, min(report_date) AS first_date, max(report_date) AS last_date,
       count(DISTINCT report_date) AS weeks_behind, min(gap) AS worst_gap, min(loaded_at) AS raised_at
FROM (SELECT *, round(progress_pct - five_year_avg_pct, 6) AS gap FROM parsed_records)
WHERE progress_pct BETWEEN 0 AND 1 AND five_year_avg_pct BETWEEN 0 AND 1 AND gap <= -0.1
GROUP BY ALL
