SELECT publisher_id, load_day, count(*) AS records, count(*) FILTER (load_day - report_date > 14) AS late_records,
       count(*) - count(progress_pct) AS empty_records, max(load_day - report_date)::INT AS max_delay_days
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_day FROM parsed_records)
GROUP BY ALL
