SELECT r.publisher_id, r.path, r.row_idx, crop, crop_season, activity, report_date,
       coalesce(has_average, false) AS has_average, is_body
FROM {sheet_context} r
LEFT JOIN {conform_crops} c ON c.publisher_id = r.publisher_id AND c.path = r.path AND c.row_idx = crop_row
LEFT JOIN {conform_activities} a ON a.publisher_id = r.publisher_id AND a.path = r.path AND a.row_idx = activity_row
LEFT JOIN {detect_layout} h ON h.publisher_id = r.publisher_id AND h.path = r.path AND h.row_idx = header_row
LEFT JOIN {week_bounds} d ON d.publisher_id = r.publisher_id AND d.path = r.path AND d.row_idx = block_row
