SELECT listing_id, url, publisher_id, page_no, link_pos, title, year, file_name
FROM {report_links} JOIN {listing_cutoff} USING (listing_id)
WHERE page_no BETWEEN 0 AND pages_kept - 1
QUALIFY row_number() OVER (PARTITION BY listing_id, url ORDER BY page_no, link_pos) = 1
