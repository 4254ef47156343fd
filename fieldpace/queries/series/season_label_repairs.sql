WITH spelled AS (
    SELECT *, try_cast(right(crop_season, 4) AS INT) - try_cast(left(crop_season, 4) AS INT) AS years_apart,
           CASE WHEN crop_season SIMILAR TO '[0-9]{4}(/[0-9]{2})?' THEN crop_season
                WHEN crop_season NOT SIMILAR TO '[0-9]{4} ?[/-] ?[0-9]{4}' THEN NULL
                WHEN years_apart = 0 THEN left(crop_season, 4)
                WHEN years_apart = 1 THEN left(crop_season, 4) || '/' || right(crop_season, 2) END AS own
    FROM published_progress
), decided AS (
    SELECT odd.publisher_id, odd.report_date, odd.crop, odd.crop_season, odd.activity, odd.state, odd.own,
           coalesce(odd.own, if(count(DISTINCT near.own) = 1, min(near.own), NULL)) AS standard_season
    FROM (FROM spelled WHERE own IS DISTINCT FROM crop_season) odd
    JOIN spelled near USING (publisher_id, crop, activity, state)
    WHERE abs(near.report_date - odd.report_date) <= 28
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT * EXCLUDE (own),
       CASE WHEN own IS NOT NULL THEN 'rewritten' WHEN standard_season IS NULL THEN 'unresolved'
            ELSE 'neighbours' END AS basis
FROM decided
