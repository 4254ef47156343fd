SELECT publisher_id, path, row_idx, width,
       [by_column[place::INT] FOR place IN generate_series(1, last_column)] AS cells, first_text, label_b
FROM (
    SELECT publisher_id, path, row_idx, width, map_from_entries(list((col_idx, cell))) AS by_column,
           max(col_idx) AS last_column, arg_min(text, col_idx) FILTER (text IS NOT NULL) AS first_text,
           max(text) FILTER (col_idx = 2) AS label_b
    FROM {stripped_cells}
    WHERE col_idx BETWEEN 1 AND width
    GROUP BY ALL
)
