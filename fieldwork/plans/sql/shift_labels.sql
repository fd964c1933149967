-- Labels as 0-based class indexes with display names.
WITH lab AS (SELECT sample_id, min(label) AS label FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id HAVING min(label) = max(label) AND min(label) BETWEEN 1 AND 9)
SELECT DISTINCT w.sample_id, l.label, CAST(l.label - 1 AS INTEGER) AS class_idx, 'class_' || CAST(l.label AS VARCHAR) AS class_name
FROM accel_windows w JOIN lab l USING (sample_id)
