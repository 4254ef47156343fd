WITH sheets AS (
    SELECT publisher_id, path, max(declared_cols) AS declared FROM sheet_cells GROUP BY ALL
), averages AS (
    SELECT DISTINCT publisher_id, path, has_average FROM {detect_layout} WHERE has_average
), texts AS (
    SELECT DISTINCT publisher_id, path, row_idx, true AS is_text
    FROM sheet_cells WHERE col_idx = 5 AND cell.kind = 'str' AND cell.text IS NOT NULL
), parsed AS (
    SELECT publisher_id, path, count(*) AS found, count(is_text) AS as_text
    FROM {build_records} LEFT JOIN texts USING (publisher_id, path, row_idx)
    GROUP BY ALL
)
SELECT publisher_id, split_part(path, '/', 1) AS folder, count(*) AS sheets, count(*) - count(found) AS unparsed,
       count(*) FILTER (coalesce(declared, 0) < 5) AS odd_width, count(has_average) AS with_average,
       coalesce(sum(found), 0)::BIGINT AS records, coalesce(sum(as_text), 0)::BIGINT AS text_values
FROM sheets LEFT JOIN averages USING (publisher_id, path) LEFT JOIN parsed USING (publisher_id, path)
GROUP BY ALL
