SELECT 'parquet' AS format, * FROM published_progress
UNION ALL
SELECT 'csv', * FROM published_progress
