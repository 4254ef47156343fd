SELECT row_number() OVER (ORDER BY report_date, crop, activity, state, publisher_id, crop_season) AS position, *
FROM published_progress
