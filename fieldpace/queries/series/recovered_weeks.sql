SELECT publisher_id, if(gap > 10, printed_on - 7, date_before) AS report_date, crop, crop_season, activity, state,
       prev_week_pct AS recovered_pct, printed_on, if(gap > 10, 'missing_report', 'unusable_value') AS reason
FROM (
    SELECT publisher_id, crop, crop_season, activity, state, later.report_date AS printed_on, later.prev_week_pct,
           max(earlier.report_date) AS date_before, min(later.report_date - earlier.report_date) AS gap,
           last(earlier.progress_pct ORDER BY earlier.report_date) AS value_before
    FROM {rejoined_series} later
    JOIN {rejoined_series} earlier USING (publisher_id, crop, crop_season, activity, state)
    WHERE earlier.report_date < later.report_date AND later.prev_week_pct BETWEEN 0 AND 1
    GROUP BY ALL
)
WHERE gap > 10 OR gap >= 4 AND coalesce(value_before NOT BETWEEN 0 AND 1, true)
