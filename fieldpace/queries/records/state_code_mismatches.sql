SELECT DISTINCT publisher_id, path, row_idx, r.state_code, r.state, coalesce(c.state, r.state_code) AS code_name
FROM parsed_records r LEFT JOIN state_codes c ON c.state_code = upper(r.state_code)
WHERE NOT is_total AND (code_name IS NULL OR code_name <> r.state)
