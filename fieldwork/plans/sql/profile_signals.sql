-- Window input totals (label null) and usable windows per label 1..9.
WITH d AS (SELECT DISTINCT sample_id, channel_values FROM accel_windows),
ls AS (SELECT sample_id, min(label) AS lo, max(label) AS hi FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id),
per AS (SELECT d.*, ls.lo, ls.hi FROM d LEFT JOIN ls USING (sample_id))
SELECT CAST(NULL AS INTEGER) AS label, (SELECT count(*) FROM accel_windows) AS n_rows, count(*) AS n_samples,
  count(*) FILTER (WHERE channel_values IS NULL) AS n_null_values,
  count(*) FILTER (WHERE channel_values IS NOT NULL AND len(channel_values) <> 453) AS n_wrong_length,
  count(*) FILTER (WHERE len(channel_values) = 453 AND NOT list_bool_and(list_transform(channel_values, lambda x: x IS NOT NULL AND isfinite(x)))) AS n_non_finite,
  count(*) FILTER (WHERE lo IS NULL) AS n_unlabelled,
  count(*) FILTER (WHERE lo <> hi OR lo NOT BETWEEN 1 AND 9 OR hi NOT BETWEEN 1 AND 9) AS n_conflict,
  CAST(min(len(channel_values)) AS INTEGER) AS min_width, CAST(max(len(channel_values)) AS INTEGER) AS max_width
FROM per
UNION ALL
SELECT CAST(r.i AS INTEGER), NULL, (SELECT count(*) FROM per WHERE lo = hi AND lo = r.i), NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM range(1, 10) r(i)
