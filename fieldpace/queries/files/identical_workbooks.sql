SELECT publisher_id, path, arg_min(path, ingest_rank) OVER same_bytes AS original_path, size_bytes,
       count(*) OVER same_bytes AS copies
FROM {scan_workbooks} JOIN raw_files USING (publisher_id, path)
WHERE size_bytes > 0
WINDOW same_bytes AS (PARTITION BY publisher_id, content)
QUALIFY path <> original_path
