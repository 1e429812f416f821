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
),
lab AS (
  SELECT label_id, file_path, timestamp AS ts_text, behavior AS b_text,
    regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS stem
  FROM behavior_labels
),
lab_named AS (
  SELECT *, upper(split_part(stem, '_', 1)) AS cow_id,
    CASE WHEN strpos(stem, '_') > 0 THEN substr(stem, strpos(stem, '_') + 1) END AS date_code
  FROM lab
),
lab_valid_name AS (
  SELECT *, TRY_CAST(trunc(CASE WHEN regexp_full_match(ts_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(ts_text AS DOUBLE)) THEN TRY_CAST(ts_text AS DOUBLE) END) AS BIGINT) AS ts_sec,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(b_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(b_text AS DOUBLE)) THEN TRY_CAST(b_text AS DOUBLE) END) AS BIGINT) AS beh
  FROM lab_named
  WHERE regexp_full_match(cow_id, 'C[0-9]+') AND date_code IS NOT NULL
),
lab_lines AS (
  SELECT label_id, file_path, cow_id, date_code, ts_sec, beh AS behavior
  FROM lab_valid_name WHERE ts_sec IS NOT NULL AND beh IS NOT NULL
),
clean_lab AS (
  SELECT cow_id, date_code, ts_sec, arg_min(behavior, label_id) AS behavior, min(label_id) AS label_id
  FROM lab_lines GROUP BY cow_id, date_code, ts_sec
),
sensor_files AS (SELECT file_path, count(*) AS n_lines FROM imu_readings GROUP BY file_path),
label_files AS (
  SELECT file_path, count(*) AS n_lines,
    regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS stem
  FROM behavior_labels GROUP BY file_path
),
label_keys AS (
  SELECT file_path AS label_file, n_lines, stem, upper(split_part(stem, '_', 1)) AS cow_id,
    CASE WHEN strpos(stem, '_') > 0 THEN substr(stem, strpos(stem, '_') + 1) END AS date_code
  FROM label_files
),
valid_label_keys AS (
  SELECT *, 'T' || CASE WHEN length(n) < 2 THEN lpad(n, 2, '0') ELSE n END AS tag_id
  FROM (SELECT *, regexp_replace(substr(cow_id, 2), '^0+([0-9])', '\1') AS n FROM label_keys
        WHERE regexp_full_match(cow_id, 'C[0-9]+') AND date_code IS NOT NULL)
),
catalog AS (
  SELECT k.cow_id, k.tag_id, k.date_code, k.label_file, s.file_path AS sensor_file
  FROM valid_label_keys k JOIN sensor_files s
    ON s.file_path = 'main_data/immu/' || k.tag_id || '/' || k.tag_id || '_' || k.date_code || '.csv'
),
recs AS (SELECT DISTINCT cow_id, date_code FROM catalog),
s AS (SELECT DISTINCT k.cow_id, k.date_code, c.ts_sec FROM clean c JOIN catalog k ON k.sensor_file = c.file_path),
l AS (SELECT c.cow_id, c.date_code, c.ts_sec FROM clean_lab c JOIN recs r ON r.cow_id = c.cow_id AND r.date_code = c.date_code),
counts AS (
  SELECT r.cow_id, r.date_code,
    (SELECT count(*) FROM s WHERE s.cow_id = r.cow_id AND s.date_code = r.date_code) AS sensor_seconds,
    (SELECT count(*) FROM l WHERE l.cow_id = r.cow_id AND l.date_code = r.date_code) AS label_seconds,
    (SELECT count(*) FROM s JOIN l USING (cow_id, date_code, ts_sec) WHERE s.cow_id = r.cow_id AND s.date_code = r.date_code) AS joined_seconds
  FROM recs r
)
SELECT cow_id, date_code, sensor_seconds, label_seconds, joined_seconds, sensor_seconds - joined_seconds AS sensor_only,
  label_seconds - joined_seconds AS label_only,
  CASE WHEN sensor_seconds = 0 THEN 0.0 ELSE joined_seconds / sensor_seconds END AS labelled_share
FROM counts
