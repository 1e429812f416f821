WITH d AS (SELECT file_path, line_no, any_value(timestamp) AS timestamp, any_value(accel_x_mps2) AS accel_x_mps2,
  any_value(accel_y_mps2) AS accel_y_mps2, any_value(accel_z_mps2) AS accel_z_mps2 FROM field_readings GROUP BY file_path, line_no),
per_file AS (SELECT file_path, count(timestamp) = 0 OR count(accel_x_mps2) = 0 OR count(accel_y_mps2) = 0 OR count(accel_z_mps2) = 0 AS lacks
  FROM d GROUP BY file_path),
lines AS (SELECT d.*, p.lacks, CASE WHEN regexp_full_match(d.timestamp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(d.timestamp AS DOUBLE)) THEN TRY_CAST(d.timestamp AS DOUBLE) END IS NOT NULL AS ts_ok, CASE WHEN regexp_full_match(d.accel_x_mps2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(d.accel_x_mps2 AS DOUBLE)) THEN TRY_CAST(d.accel_x_mps2 AS DOUBLE) END IS NOT NULL AS x_ok,
  CASE WHEN regexp_full_match(d.accel_y_mps2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(d.accel_y_mps2 AS DOUBLE)) THEN TRY_CAST(d.accel_y_mps2 AS DOUBLE) END IS NOT NULL AS y_ok, CASE WHEN regexp_full_match(d.accel_z_mps2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(d.accel_z_mps2 AS DOUBLE)) THEN TRY_CAST(d.accel_z_mps2 AS DOUBLE) END IS NOT NULL AS z_ok
  FROM d JOIN per_file p ON p.file_path = d.file_path)
SELECT file_path, line_no,
  CASE WHEN lacks THEN 'missing_column' WHEN NOT ts_ok THEN 'bad_timestamp' ELSE 'bad_accel' END AS reason,
  CASE WHEN lacks THEN NULL WHEN NOT ts_ok THEN timestamp WHEN NOT x_ok THEN accel_x_mps2 WHEN NOT y_ok THEN accel_y_mps2 ELSE accel_z_mps2 END AS raw_value
FROM lines WHERE lacks OR NOT (ts_ok AND x_ok AND y_ok AND z_ok)
