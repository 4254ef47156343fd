-- The labelled rows in the bodies of blocks, with their context and their state.
SELECT *, lower(label) SIMILAR TO '[0-9]+[\s\v\x{85}\p{Z}]*estados?' AS is_total
FROM {fill_block_context}
JOIN {conform_states} USING (publisher_id, path, row_idx)
JOIN (SELECT DISTINCT publisher_id, path, width FROM {stripped_cells}) USING (publisher_id, path)
WHERE is_body
