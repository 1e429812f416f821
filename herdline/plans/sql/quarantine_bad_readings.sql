WITH per_file AS (
  SELECT file_path, count(timestamp) = 0 OR count(accel_x_mps2) = 0 OR count(accel_y_mps2) = 0
    OR count(accel_z_mps2) = 0 AS lacks FROM imu_readings GROUP BY file_path
),
lines AS (
  SELECT r.reading_id, r.file_path, r.timestamp, r.accel_x_mps2, r.accel_y_mps2, r.accel_z_mps2, p.lacks,
    CASE WHEN regexp_full_match(r.timestamp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(r.timestamp AS DOUBLE)) THEN TRY_CAST(r.timestamp AS DOUBLE) END IS NOT NULL AS ts_ok,
    CASE WHEN regexp_full_match(r.accel_x_mps2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(r.accel_x_mps2 AS DOUBLE)) THEN TRY_CAST(r.accel_x_mps2 AS DOUBLE) END IS NOT NULL AS x_ok,
    CASE WHEN regexp_full_match(r.accel_y_mps2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(r.accel_y_mps2 AS DOUBLE)) THEN TRY_CAST(r.accel_y_mps2 AS DOUBLE) END IS NOT NULL AS y_ok,
    CASE WHEN regexp_full_match(r.accel_z_mps2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(r.accel_z_mps2 AS DOUBLE)) THEN TRY_CAST(r.accel_z_mps2 AS DOUBLE) END IS NOT NULL AS z_ok
  FROM imu_readings r JOIN per_file p ON p.file_path = r.file_path
)
SELECT reading_id, file_path,
  CASE WHEN lacks THEN 'missing_column' WHEN NOT ts_ok THEN 'bad_timestamp' ELSE 'bad_accel' END AS reason,
  CASE WHEN lacks THEN NULL WHEN NOT ts_ok THEN timestamp
       WHEN NOT x_ok THEN accel_x_mps2 WHEN NOT y_ok THEN accel_y_mps2 ELSE accel_z_mps2 END AS raw_value
FROM lines WHERE lacks OR NOT (ts_ok AND x_ok AND y_ok AND z_ok)
