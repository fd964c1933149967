-- Time-major 151 x 3 sequences of windows with exactly 453 values.
SELECT DISTINCT sample_id,
  list_transform(range(0, 151), lambda t: list_transform(range(0, 3), lambda c: channel_values[c * 151 + t + 1])) AS sequence
FROM accel_windows WHERE channel_values IS NOT NULL AND len(channel_values) = 453
