-- DuckDB has no NFKD, so the compatibility characters that reports use are spelled out.
WITH codes AS (
    SELECT stripped, coalesce(
        (SELECT min(state_code) FROM state_labels WHERE label = stripped),
        (SELECT min(state_code) FROM state_labels
         WHERE label = regexp_replace(stripped, '[\s\v\x{85}\p{Z}]+', ' ', 'g')),
        (SELECT min(state_code) FROM state_labels
         WHERE lower(strip_accents(translate(label, 'ªº¹²³⁽⁾' || chr(160), 'ao123() ')))
             = lower(strip_accents(translate(stripped, 'ªº¹²³⁽⁾' || chr(160), 'ao123() '))))) AS code
    FROM (SELECT DISTINCT stripped FROM {label_cells} WHERE stripped <> '')
)
SELECT publisher_id, path, row_idx, stripped AS label, code AS state_code, coalesce(known.state, code) AS state
FROM {label_cells} JOIN codes USING (stripped) LEFT JOIN state_codes known ON known.state_code = upper(code)
