-- Each report link with its page's publisher and time, its download URL, year and file name.
WITH resolved AS (
    SELECT *, if(contains(href, '@@download'), href, rtrim(href, '/') || '/@@download/file') AS address,
           if(starts_with(address, 'http'), address, 'https://portal.example' || address) AS url,
           coalesce(nullif(regexp_extract(href, '/([0-9]{4})/', 1), '')::INT,
                    nullif(regexp_extract(href, '20[23][0-9]'), '')::INT,
                    year(make_timestamp(epoch_us(fetched_at)))::INT) AS year,
           string_split(url, '/') AS parts,
           coalesce(if(contains(parts[-1], '@@download'), parts[-3], parts[-1]), '') AS segment
    FROM {extract_links}
    JOIN (SELECT DISTINCT listing_id, page_no, publisher_id, fetched_at FROM listing_pages) USING (listing_id, page_no)
    WHERE contains(lower(href), 'plantio-e-colheita')
), cleaned AS (
    SELECT *, [regexp_replace(raw, '[^\p{L}\p{N}_\s\v\x{85}\p{Z}.-]', '', 'g')
                   .regexp_replace('^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
               FOR raw IN [segment, title]] AS choices
    FROM resolved
), chosen AS (
    SELECT *, if(choices[1] IN ('', 'file'), choices[2][1:80], choices[1]) AS choice FROM cleaned
)
SELECT listing_id, page_no, link_pos, publisher_id, fetched_at, href, title, url, year,
       if(lower(choice) LIKE '%.xlsx', choice, choice || '.xlsx') AS file_name
FROM chosen
