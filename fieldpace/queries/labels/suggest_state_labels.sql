WITH unmatched AS (
    SELECT label, count(*) AS cells, count(DISTINCT publisher_id) AS publishers
    FROM {conform_states}
    WHERE state_code IS NULL
    GROUP BY ALL
), keys AS (
    SELECT DISTINCT stripped AS label, folded FROM {label_cells} JOIN {fold_labels} ON label = written
), spellings AS (
    SELECT state_code, lower(strip_accents(regexp_replace(label, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS spelling
    FROM state_labels
)
SELECT label, state_code, levenshtein(folded, spelling)::INT AS distance, cells, publishers
FROM unmatched JOIN keys USING (label) JOIN spellings ON length(folded) >= 4 AND levenshtein(folded, spelling) <= 2
QUALIFY row_number() OVER (PARTITION BY label ORDER BY distance, state_code) = 1
