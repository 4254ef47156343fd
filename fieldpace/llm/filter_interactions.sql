-- The result of audit_filter_interactions, document by document and order by order, for DuckDB.
WITH measured AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           rank() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id NULLS LAST) > 1 AS is_copy
    FROM documents
), judged AS (
    SELECT part,
           list_filter([
               if(len(words) < 50, 'A', NULL),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', NULL),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', NULL),
               if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
               if(is_copy, 'E', NULL)
           ], lambda letter: letter IS NOT NULL) AS failed,
           EXISTS (FROM labels WHERE labels.doc_id = measured.doc_id AND quality = 1) AS good,
           EXISTS (FROM labels WHERE labels.doc_id = measured.doc_id AND toxic = 1) AS toxic
    FROM measured
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), steps AS (
    SELECT [a.l, b.l, c.l, d.l, e.l] AS filters, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct(filters)) = 5
), cases AS (
    SELECT *, filters[step] AS letter, list_contains(failed, letter) AS fails,
           list_has_any(failed, filters[1:step - 1]) AS gone
    FROM judged, steps
), counted AS (
    SELECT part, array_to_string(filters, '') AS filter_order, step, letter,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = [letter]) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM cases
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
