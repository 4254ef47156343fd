-- Each classed row with the numbers of the heading rows that are in force at it.
WITH closest AS (
    SELECT *,
           max(row_idx) FILTER (row_class = 'crop') OVER above AS crop_row,
           max(row_idx) FILTER (row_class = 'unknown_crop') OVER above AS unknown_row,
           max(row_idx) FILTER (row_class = 'activity') OVER above AS last_activity,
           max(row_idx) FILTER (row_class = 'header') OVER above AS last_header,
           max(row_idx) FILTER (row_class = 'dates')
               OVER (above ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_dates
    FROM {classify_rows}
    WINDOW above AS (PARTITION BY publisher_id, path ORDER BY row_idx)
), in_force AS (
    SELECT *, CASE WHEN last_activity > crop_row THEN last_activity END AS activity_row,
           CASE WHEN last_header > activity_row THEN last_header END AS header_row,
           header_row IS NOT NULL AND coalesce(last_dates < header_row, true) AS waiting
    FROM closest
), dated AS (
    SELECT *, max(row_idx) FILTER (row_class = 'dates' AND waiting)
                  OVER (PARTITION BY publisher_id, path ORDER BY row_idx) AS last_block
    FROM in_force
)
SELECT publisher_id, path, row_idx, crop_row, unknown_row, activity_row, header_row,
       CASE WHEN last_block > activity_row THEN last_block END AS block_row,
       block_row IS NOT NULL AND (row_class = 'other' OR row_class IN ('years', 'dates') AND NOT waiting) AS is_body
FROM dated
