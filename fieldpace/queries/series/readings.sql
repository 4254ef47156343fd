-- The published rows with a usable value.
FROM published_progress WHERE progress_pct BETWEEN 0 AND 1
