SELECT publisher_id, path, row_idx, written AS label,
       CASE lower(regexp_replace(stripped, '[*\s\v\x{85}\p{Z}]+$', ''))
            WHEN 'semeadura' THEN 'planting' WHEN 'colheita' THEN 'harvest' END AS activity,
       length(written) - length(replace(written, '*', '')) <= 1 AS opens_block
FROM {label_cells}
WHERE activity IS NOT NULL
