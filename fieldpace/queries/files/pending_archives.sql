WITH requested AS (
    SELECT publisher_id, unnest(range(2019, 2027))::INT AS year
    FROM (SELECT publisher_id FROM archive_catalog UNION SELECT publisher_id FROM raw_files)
), known AS (
    SELECT r.publisher_id, year, url,
           (SELECT count(*) FROM raw_files f
            WHERE f.publisher_id = r.publisher_id
              AND lower(path) LIKE year || '/%.xlsx' AND path NOT LIKE '%/%/%') AS landed,
           EXISTS (FROM raw_files f WHERE f.publisher_id = r.publisher_id AND path = year || '.zip') AS has_archive
    FROM requested r LEFT JOIN archive_catalog c ON c.publisher_id = r.publisher_id AND archive_year = year
)
SELECT publisher_id, year, url, landed,
       CASE WHEN year >= 2025 THEN 'listing' WHEN url IS NULL THEN 'no_archive' WHEN landed > 0 THEN 'present'
            WHEN has_archive THEN 'unpack' ELSE 'fetch' END AS status
FROM known
