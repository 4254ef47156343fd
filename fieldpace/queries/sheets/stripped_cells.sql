-- Each non-null cell once, with its sheet's width and its stripped text unless that is blank.
SELECT DISTINCT publisher_id, path, row_idx, col_idx, cell,
       CASE WHEN max(declared_cols) OVER sheet >= 4 THEN max(declared_cols) OVER sheet ELSE 10 END AS width,
       CASE WHEN cell.kind = 'str'
            THEN nullif(regexp_replace(cell.text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '') END AS text
FROM sheet_cells
WINDOW sheet AS (PARTITION BY publisher_id, path)
QUALIFY cell IS NOT NULL
