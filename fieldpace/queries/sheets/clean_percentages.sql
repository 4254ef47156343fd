SELECT publisher_id, path, row_idx, col_idx,
       CASE WHEN cell.kind IN ('num', 'bool') THEN cell.num
            WHEN number <> '' THEN replace(number, ',', '.')::DOUBLE / 100
            WHEN text SIMILAR TO '[+-]?[0-9]+[.,][0-9]*' THEN replace(text, ',', '.')::DOUBLE / 100 END AS fraction
FROM (
    SELECT *, regexp_extract(text, '([0-9]+(?:[.,][0-9]+)?)[\s\v\x{85}\p{Z}]*%?[\s\v\x{85}\p{Z}]*'
                                   || '(?:\*+|\(.*\)|[0-9⁰¹²³⁴⁵⁶⁷⁸⁹⁽⁾]+)?$', 1) AS number
    FROM {stripped_cells}
    WHERE col_idx >= 3
)
