SELECT publisher_id, count(*) AS rows_before,
       count(DISTINCT (report_date, crop, crop_season, activity, state)) AS rows_after,
       rows_before - rows_after AS dropped, rows_before - count(DISTINCT (path, row_idx)) AS replayed
FROM parsed_records
GROUP BY publisher_id
