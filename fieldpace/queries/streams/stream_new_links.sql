SELECT publisher_id, url, first(title ORDER BY fetched_at, listing_id, page_no, link_pos) AS title,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {report_links}
GROUP BY ALL
