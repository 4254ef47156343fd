SELECT publisher_id, path, count(url) AS urls, max(downloaded_at) AS last_download,
       max(octet_length(content)) AS size_bytes,
       CASE WHEN count(content) = 0 THEN 'missing' WHEN count(url) = 0 THEN 'unlogged' ELSE 'matched' END AS status
FROM (FROM {upsert_ledger} WHERE path IS NOT NULL) FULL JOIN raw_files USING (publisher_id, path)
GROUP BY ALL
