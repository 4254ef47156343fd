SELECT publisher_id, state, a.crop AS crop_a, a.crop_season AS season_a, a.activity AS activity_a,
       b.crop AS crop_b, b.crop_season AS season_b, b.activity AS activity_b,
       greatest(a.date_10, b.date_10) AS overlap_start, least(a.date_90, b.date_90) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM {season_milestones} a JOIN {season_milestones} b USING (publisher_id, state)
WHERE a.crop < b.crop AND a.date_10 <= b.date_90 AND b.date_10 <= a.date_90
