WITH per_file AS (
  SELECT file_path, 'imu_readings' AS source, count(timestamp) AS t, count(accel_x_mps2) AS x,
    count(accel_y_mps2) AS y, count(accel_z_mps2) AS z FROM imu_readings GROUP BY file_path
  UNION ALL
  SELECT file_path, 'field_readings' AS source, count(timestamp), count(accel_x_mps2),
    count(accel_y_mps2), count(accel_z_mps2) FROM field_readings GROUP BY file_path
)
SELECT file_path, source, list_filter([CASE WHEN t = 0 THEN 'timestamp' END, CASE WHEN x = 0 THEN 'accel_x_mps2' END,
  CASE WHEN y = 0 THEN 'accel_y_mps2' END, CASE WHEN z = 0 THEN 'accel_z_mps2' END], lambda v: v IS NOT NULL) AS missing
FROM per_file WHERE t = 0 OR x = 0 OR y = 0 OR z = 0
