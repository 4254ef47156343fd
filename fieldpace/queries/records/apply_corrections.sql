WITH offered AS (
    SELECT * EXCLUDE (path, row_idx, loaded_at)
    FROM parsed_records
    WHERE progress_pct BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY publisher_id, report_date, crop, crop_season, activity, state
                               ORDER BY loaded_at DESC, string_split(path, '/') DESC, row_idx DESC) = 1
), changed AS (
    SELECT o.*, if(p.publisher_id IS NULL, 'inserted', 'updated') AS action
    FROM offered o LEFT JOIN published_progress p USING (publisher_id, report_date, crop, crop_season, activity, state)
    WHERE o.progress_pct IS DISTINCT FROM p.progress_pct OR o.prev_week_pct IS DISTINCT FROM p.prev_week_pct
       OR o.prev_year_pct IS DISTINCT FROM p.prev_year_pct OR o.five_year_avg_pct IS DISTINCT FROM p.five_year_avg_pct
)
FROM changed
UNION ALL
SELECT *, 'kept'
FROM published_progress ANTI JOIN changed USING (publisher_id, report_date, crop, crop_season, activity, state)
