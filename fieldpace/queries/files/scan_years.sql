SELECT * REPLACE (row_number() OVER (PARTITION BY publisher_id ORDER BY year DESC, ingest_rank) AS ingest_rank)
FROM {scan_workbooks}
WHERE year IS NOT NULL
