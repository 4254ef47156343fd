WITH blocks AS (
    SELECT publisher_id, path, row_idx, crop, crop_season, activity, report_date, has_average,
           lead(row_idx) OVER (PARTITION BY publisher_id, path ORDER BY row_idx) AS next_block,
           min(row_idx) OVER (PARTITION BY publisher_id, path, crop, crop_season, activity, report_date) AS first_alike
    FROM {fill_block_context} JOIN {sheet_context} USING (publisher_id, path, row_idx)
    WHERE row_idx = block_row
)
SELECT b.publisher_id, b.path, b.row_idx, b.crop, b.crop_season, b.activity, b.report_date, has_average,
       count(*) FILTER (NOT is_total) AS state_rows, count(*) FILTER (is_total) AS total_rows,
       max(r.row_idx) AS last_row, b.row_idx > first_alike AS is_repeat
FROM blocks b LEFT JOIN {build_records} r
  ON r.publisher_id = b.publisher_id AND r.path = b.path
 AND r.row_idx > b.row_idx AND r.row_idx < coalesce(next_block, 2147483647)
GROUP BY ALL
