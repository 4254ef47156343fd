WITH figures AS (
    SELECT publisher_id, path, row_idx,
           max(fraction) FILTER (col_idx = 3) AS c, max(fraction) FILTER (col_idx = 4) AS d,
           max(fraction) FILTER (col_idx = 5) AS e, max(fraction) FILTER (col_idx = 6) AS f
    FROM {clean_percentages}
    GROUP BY ALL
)
SELECT publisher_id, path, row_idx, report_date, report_date - 6 AS week_start, report_date AS week_end,
       crop, crop_season, activity, if(is_total, 'Total', state) AS state, if(is_total, '', state_code) AS state_code,
       is_total, e AS progress_pct, d AS prev_week_pct, c AS prev_year_pct,
       if(has_average AND width >= 6, f, NULL) AS five_year_avg_pct, string_split(path, '/')[-1] AS source_file
FROM {body_rows} LEFT JOIN figures USING (publisher_id, path, row_idx)
WHERE (is_total OR state_code IS NOT NULL) AND width <> 4
