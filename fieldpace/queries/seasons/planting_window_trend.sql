SELECT crop, state, count(*) AS points, count(DISTINCT season_year) AS seasons, avg(half_day) AS mean_half_day,
       round((count(*) * sum(season_year * half_day::BIGINT) - sum(season_year) * sum(half_day))
             / (count(*) * sum(season_year * season_year) - sum(season_year) * sum(season_year)), 6) AS days_per_year
FROM {half_days}
GROUP BY ALL
HAVING seasons >= 3
