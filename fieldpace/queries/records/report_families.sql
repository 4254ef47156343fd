WITH RECURSIVE links AS (
    SELECT DISTINCT publisher_id, a.path AS via, b.path AS neighbour
    FROM parsed_records a JOIN parsed_records b USING (publisher_id, report_date, crop, crop_season, activity, state)
), reached AS (
    SELECT publisher_id, via AS path, neighbour AS via FROM links
    UNION
    SELECT publisher_id, path, neighbour FROM reached JOIN links USING (publisher_id, via)
)
SELECT publisher_id, path, min(via) AS family_path, count(*) AS family_size FROM reached GROUP BY ALL
