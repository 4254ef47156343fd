SELECT rule, count(*) FILTER (broken) AS violations, count(*) AS checked, NOT bool_or(broken) AS passed
FROM {checked_records} UNPIVOT (broken FOR rule IN (
    unknown_crop, unknown_activity, progress_range, prev_week_range, prev_year_range, state_code_length))
GROUP BY rule
