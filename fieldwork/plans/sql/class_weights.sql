-- N / (K n_c) over clean labelled windows, clipped to [0.5, 5].
WITH lab AS (SELECT sample_id, min(label) AS label FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id HAVING min(label) = max(label) AND min(label) BETWEEN 1 AND 9), clean AS (SELECT DISTINCT sample_id, subject_id, channel_values FROM accel_windows WHERE channel_values IS NOT NULL AND len(channel_values) = 453 AND list_bool_and(list_transform(channel_values, lambda x: x IS NOT NULL AND isfinite(x)))),
c AS (SELECT label, count(*) AS n FROM clean JOIN lab USING (sample_id) GROUP BY label)
SELECT label, n, least(greatest((SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n), 0.5), 5.0) AS weight FROM c
