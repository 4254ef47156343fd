SELECT publisher_id, crop, state, covered_since, min(year) AS first_year, min(report_date) AS first_date,
       count(DISTINCT year) AS seasons
FROM (
    SELECT *, try_cast(left(crop_season, 4) AS INT) AS year,
           min(year) OVER (PARTITION BY publisher_id, crop) AS covered_since
    FROM {readings}
    WHERE NOT is_total AND progress_pct > 0 AND regexp_matches(crop_season, '^[0-9]{4}')
)
GROUP BY ALL
HAVING first_year > covered_since
