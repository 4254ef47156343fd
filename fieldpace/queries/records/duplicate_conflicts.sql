SELECT publisher_id, report_date, crop, crop_season, activity, state,
       count(*) AS records, count(DISTINCT path) AS files, count(DISTINCT [progress_pct]) AS versions,
       first(progress_pct ORDER BY string_split(path, '/'), row_idx) AS kept_pct,
       first(path ORDER BY string_split(path, '/'), row_idx) AS kept_path,
       min(progress_pct) AS min_pct, max(progress_pct) AS max_pct
FROM (SELECT DISTINCT * FROM parsed_records)
GROUP BY ALL
HAVING versions > 1
