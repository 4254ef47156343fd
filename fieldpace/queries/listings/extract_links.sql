-- DuckDB can't decode HTML entities, so the ones that the listing sites use are spelled out.
WITH visible AS (
    SELECT DISTINCT listing_id, page_no,
           regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '<br>', 'g')
               .replace('&nbsp;', chr(160)).replace('&raquo;', '»').replace('&ccedil;', 'ç')
               .replace('&#227;', 'ã').replace('&#x43;', 'C').replace('&amp;', '&')
               .regexp_extract_all('(?is)<a\s(?:"[^"]*"|''[^'']*''|[^>])*>.*?</a\s*>') AS elements
    FROM listing_pages
), links AS (
    SELECT *, trim(regexp_extract(element, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''') AS href,
           array_to_string([regexp_replace(piece, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
                            FOR piece IN regexp_split_to_array(element, '<(?:"[^"]*"|''[^'']*''|[^>])*>')], '') AS text
    FROM (SELECT listing_id, page_no, generate_subscripts(elements, 1) AS place, unnest(elements) AS element
          FROM visible)
    WHERE regexp_matches(element, '(?i)\shref\s*=')
)
SELECT listing_id, page_no, row_number() OVER (PARTITION BY listing_id, page_no ORDER BY place)::INT AS link_pos, href,
       if(text = '', regexp_replace(string_split(rtrim(href, '/'), '/')[-1], '(.)\.[^.]+$', '\1'), text) AS title
FROM links
