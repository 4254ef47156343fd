-- Each planting's days from the start of its season's year until it was half done.
SELECT publisher_id, crop, crop_season, state, try_cast(left(crop_season, 4) AS INT) AS season_year,
       (date_50 - make_date(season_year, 1, 1))::INT AS half_day
FROM {season_milestones}
WHERE activity = 'planting' AND date_50 IS NOT NULL AND regexp_matches(crop_season, '^[0-9]{4}')
