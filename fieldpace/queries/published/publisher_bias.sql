WITH RECURSIVE shared AS (
    FROM {readings}
    WHERE NOT is_total
    QUALIFY count(*) OVER (PARTITION BY report_date, crop, crop_season, activity, state) >= 2
), fitted AS (
    SELECT 0 AS iteration, publisher_id, count(*) AS readings, 0::DOUBLE AS bias FROM shared GROUP BY publisher_id
    UNION ALL
    SELECT iteration + 1, publisher_id, count(*), avg(progress_pct - level)
    FROM (
        SELECT *, avg(progress_pct - bias) OVER (PARTITION BY report_date, crop, crop_season, activity, state) AS level
        FROM shared JOIN fitted USING (publisher_id)
        WHERE iteration < 10
    )
    GROUP BY ALL
)
SELECT publisher_id, readings, bias FROM fitted WHERE iteration = 10
