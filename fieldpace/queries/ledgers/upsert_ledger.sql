WITH newest AS (
    SELECT publisher_id, url, path, downloaded_at
    FROM downloads
    QUALIFY row_number() OVER (PARTITION BY publisher_id, url ORDER BY downloaded_at DESC, download_id DESC) = 1
), decided AS (
    SELECT publisher_id, url, logged, newest,
           CASE WHEN logged.url IS NULL THEN 'inserted'
                WHEN newest.url IS NULL OR newest.downloaded_at < logged.downloaded_at THEN 'kept'
                ELSE 'updated' END AS action
    FROM {ledger_json} logged FULL JOIN newest USING (publisher_id, url)
)
SELECT publisher_id, url, if(action = 'kept', logged.path, newest.path) AS path,
       if(action = 'kept', logged.downloaded_at, newest.downloaded_at) AS downloaded_at, action
FROM decided
