SELECT publisher_id, crop, activity, count(*) AS records, min(report_date) AS min_date, max(report_date) AS max_date
FROM published_progress
GROUP BY ALL
