FROM (
    SELECT publisher_id, report_date, crop, crop_season, activity, progress_pct,
           'pct_' || if(is_total, 'total', nullif(lower(state_code), 'total')) AS heading
    FROM published_progress
) PIVOT (max(progress_pct) FOR heading IN (
    'pct_ac', 'pct_al', 'pct_am', 'pct_ap', 'pct_ba', 'pct_ce', 'pct_df', 'pct_es', 'pct_go', 'pct_ma',
    'pct_mg', 'pct_ms', 'pct_mt', 'pct_pa', 'pct_pb', 'pct_pe', 'pct_pi', 'pct_pr', 'pct_rj', 'pct_rn',
    'pct_ro', 'pct_rr', 'pct_rs', 'pct_sc', 'pct_se', 'pct_sp', 'pct_to', 'pct_total'))
