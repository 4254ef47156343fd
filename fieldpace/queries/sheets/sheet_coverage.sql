SELECT crop, activity, count(*) AS parsed,
       count(DISTINCT (publisher_id, report_date, crop, crop_season, activity, state)) AS records,
       count(DISTINCT publisher_id) AS publishers, min(report_date) AS min_date, max(report_date) AS max_date
FROM {build_records}
GROUP BY ALL
