-- ceil(0.15 N) test windows shared by largest remainder, ranked by md5('42:<sample_id>') per label.
WITH lab AS (SELECT sample_id, min(label) AS label FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id HAVING min(label) = max(label) AND min(label) BETWEEN 1 AND 9), clean AS (SELECT DISTINCT sample_id, subject_id, channel_values FROM accel_windows WHERE channel_values IS NOT NULL AND len(channel_values) = 453 AND list_bool_and(list_transform(channel_values, lambda x: x IS NOT NULL AND isfinite(x)))),
rows AS (SELECT sample_id, label FROM clean JOIN lab USING (sample_id)),
c AS (SELECT label, count(*) AS n, floor(count(*) * 3 / 20) AS fq, count(*) * 3 - floor(count(*) * 3 / 20) * 20 AS rem FROM rows GROUP BY label),
q AS (
  SELECT label, fq + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= (SELECT ceil(sum(n) * 3 / 20) - sum(fq) FROM c) THEN 1 ELSE 0 END AS quota FROM c
),
r AS (SELECT sample_id, label, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) - 1 AS k FROM rows)
SELECT r.sample_id, r.label, CASE WHEN r.k < q.quota THEN 'test' ELSE 'train' END AS part FROM r JOIN q USING (label)
