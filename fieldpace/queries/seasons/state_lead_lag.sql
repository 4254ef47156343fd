SELECT crop, a.state AS state_a, b.state AS state_b, count(*) AS pairs, avg(b.peak_date - a.peak_date) AS mean_lag_days,
       count(*) FILTER (a.peak_date < b.peak_date) AS a_first, count(*) FILTER (b.peak_date < a.peak_date) AS b_first
FROM {peak_harvest_weeks} a JOIN {peak_harvest_weeks} b USING (publisher_id, crop, crop_season)
WHERE a.state < b.state
GROUP BY ALL
