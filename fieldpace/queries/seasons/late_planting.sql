SELECT *, half_day - usual_day AS delay_days, half_day - usual_day >= 10 AS is_late
FROM (
    SELECT this.*, count(*) AS earlier, median(past.half_day) AS usual_day
    FROM {half_days} this JOIN {half_days} past USING (publisher_id, crop, state)
    WHERE past.season_year < this.season_year
    GROUP BY ALL
)
WHERE earlier >= 2
