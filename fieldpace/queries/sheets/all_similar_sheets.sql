-- Every pair that near_duplicate_sheets looks for, found by comparing all sheets that share a cell.
WITH contents AS (
    SELECT publisher_id, path, row_idx, col_idx, cell::VARCHAR AS value,
           count(*) OVER (PARTITION BY publisher_id, path) AS size
    FROM {stripped_cells}
)
SELECT publisher_id, a.path AS path_a, b.path AS path_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM contents a JOIN contents b USING (publisher_id, row_idx, col_idx, value)
WHERE a.path < b.path
GROUP BY publisher_id, a.path, b.path, a.size, b.size
HAVING similarity >= 0.8
