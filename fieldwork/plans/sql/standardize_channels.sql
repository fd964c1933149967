-- Each value z-scored by its channel's mean and population deviation over all clean windows.
WITH clean AS (SELECT DISTINCT sample_id, subject_id, channel_values FROM accel_windows WHERE channel_values IS NOT NULL AND len(channel_values) = 453 AND list_bool_and(list_transform(channel_values, lambda x: x IS NOT NULL AND isfinite(x)))),
cells AS (SELECT sample_id, generate_subscripts(channel_values, 1) - 1 AS i, unnest(channel_values) AS v FROM clean),
st AS (SELECT floor(i / 151) AS c, avg(v) AS mean, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS sd FROM cells GROUP BY 1)
SELECT sample_id, list((v - mean) / sd ORDER BY i) AS z FROM cells JOIN st ON floor(cells.i / 151) = st.c GROUP BY sample_id
