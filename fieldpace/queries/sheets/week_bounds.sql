SELECT *, dates[-1] AS report_date, dates[-1] - 6 AS week_start, dates[-1] AS week_end,
       dates[-1] = list_max(dates) AS is_greatest
FROM (
    SELECT publisher_id, path, row_idx, list(cell.date ORDER BY col_idx) AS dates
    FROM {stripped_cells}
    WHERE col_idx BETWEEN 3 AND width AND cell.kind = 'date' AND cell.date IS NOT NULL
    GROUP BY ALL
)
