-- Windows with their single usable label.
WITH lab AS (SELECT sample_id, min(label) AS label FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id HAVING min(label) = max(label) AND min(label) BETWEEN 1 AND 9)
SELECT DISTINCT w.sample_id, w.subject_id, l.label FROM accel_windows w JOIN lab l USING (sample_id)
