SELECT DISTINCT listing_id, page_no, download_id, publisher_id, url, fetched_at, downloaded_at,
       (epoch_us(downloaded_at) - epoch_us(fetched_at)) / 1000000 AS delay_seconds
FROM {report_links} JOIN downloads USING (publisher_id, url)
WHERE delay_seconds BETWEEN 0 AND 24 * 60 * 60
