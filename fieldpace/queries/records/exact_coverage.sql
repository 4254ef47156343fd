-- The counts that approx_coverage estimates.
SELECT crop, activity, count(*) AS rows_seen,
       count(DISTINCT (publisher_id, report_date, crop, crop_season, activity, state)) AS records,
       count(DISTINCT (publisher_id, path)) AS files, count(DISTINCT publisher_id) AS publishers
FROM parsed_records
GROUP BY GROUPING SETS ((crop, activity), ())
