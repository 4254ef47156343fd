WITH pairs AS (
    SELECT listing_id, publisher_id,
           lag(listing_id) OVER (PARTITION BY publisher_id ORDER BY seen, listing_id) AS previous_id
    FROM (SELECT listing_id, min(publisher_id) AS publisher_id, min(fetched_at) AS seen FROM listing_pages GROUP BY ALL)
    QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT pairs.*, url, title AS old_title FROM pairs JOIN {discover_reports} r ON r.listing_id = previous_id
), later AS (
    SELECT pairs.*, url, title AS new_title FROM pairs JOIN {discover_reports} USING (listing_id)
)
SELECT listing_id, url, publisher_id, previous_id,
       CASE WHEN old_title IS NULL THEN 'added' WHEN new_title IS NULL THEN 'removed' ELSE 'retitled' END AS change,
       old_title, new_title
FROM earlier FULL JOIN later USING (listing_id, url, publisher_id, previous_id)
WHERE old_title IS DISTINCT FROM new_title
