SELECT publisher_id, path, string_split(path, '/')[-1] AS source_file,
       CASE WHEN regexp_full_match(split_part(path, '/', 1), '[0-9]{4}') THEN split_part(path, '/', 1)::INT END AS year,
       octet_length(content) AS size_bytes,
       row_number() OVER (PARTITION BY publisher_id ORDER BY string_split(path, '/')) AS ingest_rank
FROM raw_files
WHERE lower(path) LIKE '%.xlsx' AND left(string_split(path, '/')[-1], 1) NOT IN ('~', '.')
