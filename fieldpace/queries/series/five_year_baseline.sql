WITH yearly AS (
    SELECT publisher_id, t.report_date, crop, t.crop_season, activity, state, back, avg(r.progress_pct) AS mean
    FROM (SELECT *, unnest(range(1, 6)) AS back FROM published_progress) t
    JOIN {readings} r USING (publisher_id, crop, activity, state)
    WHERE abs(t.report_date - r.report_date - 364 * back) <= 3
    GROUP BY ALL
)
SELECT publisher_id, report_date, crop, crop_season, activity, state,
       count(mean)::INT AS years_used, avg(mean) AS baseline,
       if(five_year_avg_pct BETWEEN 0 AND 1, five_year_avg_pct, avg(mean)) AS average_filled
FROM published_progress LEFT JOIN yearly USING (publisher_id, report_date, crop, crop_season, activity, state)
GROUP BY publisher_id, report_date, crop, crop_season, activity, state, five_year_avg_pct
