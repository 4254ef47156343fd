SELECT *, contains(lower(header_text), 'dia') AND contains(lower(header_text), 'ano') AS has_average
FROM (
    SELECT publisher_id, path, row_idx, string_agg(text, ' ' ORDER BY col_idx) AS header_text
    FROM {stripped_cells}
    WHERE col_idx BETWEEN 1 AND width
    GROUP BY ALL
    HAVING bool_or(col_idx = 2 AND lower(text) SIMILAR TO 'estado|unidade da federa[çc][ãa]o')
)
