-- DuckDB has no NFKD, so the compatibility characters that reports use are spelled out.
SELECT *, count(*) OVER (PARTITION BY folded) AS spellings
FROM (
    SELECT written AS label, lower(strip_accents(translate(spaced, 'ªº¹²³⁽⁾' || chr(160), 'ao123() '))) AS folded,
           count(*) AS cells
    FROM (SELECT written, regexp_replace(stripped, '[\s\v\x{85}\p{Z}]+', ' ', 'g') AS spaced FROM {label_cells})
    GROUP BY ALL
)
