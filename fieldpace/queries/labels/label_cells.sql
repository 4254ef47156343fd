-- Each text cell of column B once, as written and stripped.
SELECT DISTINCT publisher_id, path, row_idx, cell.text AS written,
       regexp_replace(cell.text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS stripped
FROM sheet_cells
WHERE col_idx = 2 AND cell.kind = 'str' AND cell.text IS NOT NULL
