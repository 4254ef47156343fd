SELECT listing_id, url, page_no, link_pos, title, count(*) OVER (PARTITION BY listing_id, url) AS sightings
FROM {report_links}
QUALIFY row_number() OVER (PARTITION BY listing_id, url ORDER BY page_no, link_pos) = 1
