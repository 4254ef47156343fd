SELECT value AS label, count(*) AS occurrences
FROM {rejected_rows}
WHERE reason = 'unknown_label'
GROUP BY value
QUALIFY 200 * occurrences >= sum(occurrences) OVER ()
