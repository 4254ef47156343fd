WITH months AS (
    SELECT publisher_id, crop, crop_season, activity, state,
           last_day(unnest(generate_series(date_trunc('month', min(report_date)), max(report_date), INTERVAL 1 MONTH)))
               AS month_end
    FROM {readings}
    GROUP BY publisher_id, crop, crop_season, activity, state
)
SELECT publisher_id, crop, crop_season, activity, state, month_end, max(report_date) AS report_date,
       arg_max(progress_pct, report_date) AS progress_pct, min(month_end - report_date)::INT AS age_days
FROM months JOIN {readings} USING (publisher_id, crop, crop_season, activity, state)
WHERE report_date <= month_end
GROUP BY ALL
