SELECT publisher_id, path, row_idx, unknown_row AS header_row, crop_label AS header_label,
       report_date, crop, crop_season, activity, state, progress_pct
FROM {build_records}
JOIN {sheet_context} USING (publisher_id, path, row_idx)
JOIN (SELECT publisher_id, path, row_idx AS unknown_row, crop_label FROM {conform_crops})
     USING (publisher_id, path, unknown_row)
WHERE unknown_row > crop_row
