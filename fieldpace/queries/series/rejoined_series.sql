-- The published rows under their standard season labels.
SELECT * EXCLUDE (standard_season, basis) REPLACE (coalesce(standard_season, p.crop_season) AS crop_season)
FROM published_progress p
LEFT JOIN {season_label_repairs} USING (publisher_id, report_date, crop, crop_season, activity, state)
QUALIFY row_number() OVER (
    PARTITION BY publisher_id, report_date, crop, coalesce(standard_season, p.crop_season), activity, state
    ORDER BY basis IS NOT NULL, p.crop_season) = 1
