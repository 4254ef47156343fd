WITH labelled AS (
    SELECT *, (
        SELECT near.crop_season FROM published_progress near
        WHERE odd.crop_season NOT SIMILAR TO '[0-9]{4}(/[0-9]{2})?' AND near.crop_season SIMILAR TO '[0-9]{4}(/[0-9]{2})?'
          AND near.publisher_id = odd.publisher_id AND near.crop = odd.crop AND near.activity = odd.activity
          AND near.state = odd.state AND abs(near.report_date - odd.report_date) <= 28
        ORDER BY abs(near.report_date - odd.report_date), near.report_date, near.crop_season LIMIT 1) AS mended
    FROM published_progress odd
), cleaned AS (
    SELECT * EXCLUDE (mended) REPLACE (
               coalesce(mended, l.crop_season) AS crop_season,
               if(progress_pct BETWEEN 0 AND 1, progress_pct, NULL) AS progress_pct,
               if(prev_week_pct BETWEEN 0 AND 1, prev_week_pct, NULL) AS prev_week_pct,
               if(prev_year_pct BETWEEN 0 AND 1, prev_year_pct, NULL) AS prev_year_pct,
               if(five_year_avg_pct BETWEEN 0 AND 1, five_year_avg_pct, NULL) AS five_year_avg_pct),
           if(mended IS NULL, NULL, l.crop_season) AS old_season
    FROM labelled l
), kept AS (
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY publisher_id, report_date, crop, crop_season, activity, state ORDER BY old_season NULLS FIRST) = 1
), followed AS (
    SELECT *, report_date - lag(report_date) OVER series AS gap,
           if(progress_pct IS NULL AND lead(report_date) OVER series - report_date BETWEEN 4 AND 10,
              lead(prev_week_pct) OVER series, NULL) AS filling
    FROM kept WINDOW series AS (PARTITION BY publisher_id, crop, crop_season, activity, state ORDER BY report_date)
)
SELECT * EXCLUDE (gap, filling) REPLACE (coalesce(progress_pct, filling) AS progress_pct),
       filling IS NOT NULL AS recovered
FROM followed
UNION ALL
SELECT publisher_id, report_date - 7, week_start - 7, week_end - 7, crop, crop_season, activity, state, state_code,
       is_total, prev_week_pct, NULL, NULL, NULL, source_file, NULL, true
FROM followed WHERE gap > 10 AND prev_week_pct IS NOT NULL
