SELECT publisher_id, path, row_idx, min(col_idx) AS col_idx, 'unknown_crop' AS reason, crop_label AS value
FROM {conform_crops} JOIN {stripped_cells} USING (publisher_id, path, row_idx)
WHERE crop IS NULL AND text IS NOT NULL AND col_idx >= 1
GROUP BY ALL
UNION ALL
SELECT publisher_id, path, row_idx, 2, 'unknown_label', label
FROM {body_rows}
WHERE NOT is_total AND state_code IS NULL AND lower(label) NOT IN ('fonte:', 'nota:', 'obs:')
UNION ALL
SELECT publisher_id, path, row_idx, 2, 'short_row', label
FROM {body_rows}
WHERE (is_total OR state_code IS NOT NULL) AND width = 4
UNION ALL
SELECT publisher_id, path, row_idx, col_idx, 'bad_percentage', text
FROM {body_rows} JOIN {stripped_cells} USING (publisher_id, path, row_idx, width)
JOIN {clean_percentages} USING (publisher_id, path, row_idx, col_idx)
WHERE (is_total OR state_code IS NOT NULL) AND col_idx <= least(7, width) AND fraction IS NULL AND text <> '-'
