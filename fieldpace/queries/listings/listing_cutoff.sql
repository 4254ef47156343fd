WITH first_pages AS (
    SELECT listing_id, url, min(page_no) FILTER (page_no >= 0) AS first_page FROM {report_links} GROUP BY ALL
), reasons AS (
    SELECT listing_id, page_no,
           CASE WHEN page_no = 50 THEN 'limit' WHEN fetched_at IS NULL THEN 'missing' WHEN html IS NULL THEN 'failed'
                WHEN NOT EXISTS (FROM first_pages f
                                 WHERE f.listing_id = visits.listing_id AND first_page = visits.page_no)
                THEN 'no_new_links' END AS reason
    FROM (SELECT listing_id, unnest(range(51))::INT AS page_no
          FROM (SELECT DISTINCT listing_id FROM listing_pages)) visits
    LEFT JOIN listing_pages USING (listing_id, page_no)
), stops AS (
    SELECT listing_id, min(page_no) AS pages_kept, arg_min(reason, page_no) AS stop_reason
    FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT listing_id, pages_kept, stop_reason, count(url) FILTER (first_page < pages_kept) AS links_found,
       count(url) - count(url) FILTER (first_page < pages_kept) AS links_missed
FROM stops LEFT JOIN first_pages USING (listing_id)
GROUP BY ALL
