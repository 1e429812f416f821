WITH parsed AS (
  SELECT reading_id, file_path,
    regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS stem,
    CASE WHEN regexp_full_match(timestamp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(timestamp AS DOUBLE)) THEN TRY_CAST(timestamp AS DOUBLE) END AS ts,
    CASE WHEN regexp_full_match(accel_x_mps2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(accel_x_mps2 AS DOUBLE)) THEN TRY_CAST(accel_x_mps2 AS DOUBLE) END AS ax,
    CASE WHEN regexp_full_match(accel_y_mps2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(accel_y_mps2 AS DOUBLE)) THEN TRY_CAST(accel_y_mps2 AS DOUBLE) END AS ay,
    CASE WHEN regexp_full_match(accel_z_mps2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(accel_z_mps2 AS DOUBLE)) THEN TRY_CAST(accel_z_mps2 AS DOUBLE) END AS az,
    CASE WHEN regexp_full_match(mag_x_uT, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(mag_x_uT AS DOUBLE)) THEN TRY_CAST(mag_x_uT AS DOUBLE) END AS mx,
    CASE WHEN regexp_full_match(mag_y_uT, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(mag_y_uT AS DOUBLE)) THEN TRY_CAST(mag_y_uT AS DOUBLE) END AS my,
    CASE WHEN regexp_full_match(mag_z_uT, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(mag_z_uT AS DOUBLE)) THEN TRY_CAST(mag_z_uT AS DOUBLE) END AS mz
  FROM imu_readings
),
clean AS (
  SELECT reading_id, file_path,
    split_part(stem, '_', 1) AS tag_id,
    CASE WHEN strpos(stem, '_') > 0 THEN substr(stem, strpos(stem, '_') + 1) END AS date_code,
    CAST(floor(ts) AS BIGINT) AS ts_sec, ts AS timestamp,
    ax AS accel_x_mps2, ay AS accel_y_mps2, az AS accel_z_mps2,
    sqrt(ax*ax + ay*ay + az*az) AS accel_mag,
    mx AS mag_x_uT, my AS mag_y_uT, mz AS mag_z_uT,
    sqrt(mx*mx + my*my + mz*mz) AS mag_mag
  FROM parsed
  WHERE ts IS NOT NULL AND ax IS NOT NULL AND ay IS NOT NULL AND az IS NOT NULL
)
SELECT reading_id, tag_id, date_code, ts_sec, timestamp, accel_x_mps2, accel_y_mps2, accel_z_mps2, accel_mag,
  mag_x_uT, mag_y_uT, mag_z_uT, mag_mag FROM clean
