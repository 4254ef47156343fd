-- DuckDB has no NFKD, so the compatibility characters that reports use are spelled out.
WITH leftmost AS (
    SELECT publisher_id, path, row_idx,
           regexp_extract(arg_min(text, col_idx),
                          '(?i)^(.+?)[\s\v\x{85}\p{Z}]*-[\s\v\x{85}\p{Z}]*safra[\s\v\x{85}\p{Z}]+(.+)$',
                          ['label', 'season']) AS heading
    FROM {stripped_cells}
    WHERE col_idx BETWEEN 1 AND width AND text IS NOT NULL
    GROUP BY ALL
), headings AS (
    SELECT *, regexp_replace(heading.label, '[\s\v\x{85}\p{Z}]+', ' ', 'g') AS spaced
    FROM leftmost
    WHERE heading.label <> ''
)
SELECT publisher_id, path, row_idx, heading.label AS crop_label, heading.season AS crop_season, min(crop) AS crop
FROM headings LEFT JOIN crop_labels
  ON lower(strip_accents(translate(spaced, 'ªº¹²³⁽⁾' || chr(160), 'ao123() ')))
   = lower(strip_accents(translate(label, 'ªº¹²³⁽⁾' || chr(160), 'ao123() ')))
GROUP BY ALL
