WITH wanted AS (
    SELECT *, year || '/' || file_name AS path
    FROM {discover_reports}
    JOIN (SELECT DISTINCT listing_id, page_no, fetched_at FROM listing_pages) USING (listing_id, page_no)
    QUALIFY row_number() OVER (PARTITION BY publisher_id, url ORDER BY fetched_at, listing_id, page_no, link_pos) = 1
)
SELECT publisher_id, url, title, path,
       CASE WHEN landed_at IS NOT NULL THEN 'present'
            WHEN row_number() OVER (same_path ORDER BY fetched_at, listing_id, page_no, link_pos) = 1 THEN 'fetch'
            ELSE 'collision' END AS status,
       count(*) OVER same_path AS urls_on_path
FROM wanted LEFT JOIN raw_files USING (publisher_id, path)
WINDOW same_path AS (PARTITION BY publisher_id, path)
