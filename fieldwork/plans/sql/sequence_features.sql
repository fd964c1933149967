-- Mean, population deviation, range, mean absolute step and lag-1 autocorrelation per channel.
WITH clean AS (SELECT DISTINCT sample_id, subject_id, channel_values FROM accel_windows WHERE channel_values IS NOT NULL AND len(channel_values) = 453 AND list_bool_and(list_transform(channel_values, lambda x: x IS NOT NULL AND isfinite(x)))),
ch AS (SELECT sample_id, c, list_slice(channel_values, c * 151 + 1, c * 151 + 151) AS s FROM clean, range(0, 3) t(c)),
m AS (SELECT sample_id, c, s, list_sum(s) / 151 AS mean FROM ch),
f AS (
  SELECT sample_id, c, mean,
    list_sum(list_transform(s, lambda x: (x - mean) * (x - mean))) AS ss,
    list_max(s) - list_min(s) AS rng,
    list_sum(list_transform(range(1, 151), lambda i: abs(s[i + 1] - s[i]))) / 150 AS step,
    list_sum(list_transform(range(1, 151), lambda i: (s[i] - mean) * (s[i + 1] - mean))) AS cross_sum
  FROM m
)
SELECT sample_id, list(v ORDER BY c, j) AS features FROM (
  SELECT sample_id, c, unnest([0, 1, 2, 3, 4]) AS j,
         unnest([mean, sqrt(ss / 151), rng, step, CASE WHEN ss = 0 THEN 0.0 ELSE cross_sum / ss END]) AS v
  FROM f
) GROUP BY sample_id
