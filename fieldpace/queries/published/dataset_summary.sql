SELECT publisher_id, count(*) AS records, min(report_date) AS min_date, max(report_date) AS max_date,
       list_sort(list(DISTINCT crop)) AS crops, list_sort(list(DISTINCT activity)) AS activities,
       count(DISTINCT state) AS states, count(DISTINCT source_file) AS source_files
FROM published_progress
GROUP BY ALL
