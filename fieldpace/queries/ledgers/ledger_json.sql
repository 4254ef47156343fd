SELECT publisher_id, entry.key AS url, entry.value.path AS path,
       try_cast(entry.value.timestamp AS TIMESTAMPTZ) AS downloaded_at
FROM (
    SELECT publisher_id, unnest(map_entries(json_transform(
               json_extract(if(json_valid(body), body, NULL), '$.downloaded'),
               '"MAP(VARCHAR, STRUCT(path VARCHAR, \"timestamp\" VARCHAR))"'))) AS entry
    FROM ledger_files
)
