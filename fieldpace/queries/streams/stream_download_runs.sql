WITH marked AS (
    SELECT *, epoch_us(downloaded_at) - lag(epoch_us(downloaded_at)) OVER in_time > 30 * 60 * 1000000 AS after_pause
    FROM (SELECT DISTINCT * FROM downloads)
    WINDOW in_time AS (PARTITION BY publisher_id ORDER BY downloaded_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY publisher_id ORDER BY downloaded_at) AS run FROM marked
)
SELECT publisher_id, min(downloaded_at) AS started_at, max(downloaded_at) AS ended_at, count(*) AS downloads,
       count(*) FILTER (path LIKE '%.zip') AS archives
FROM numbered
GROUP BY publisher_id, run
