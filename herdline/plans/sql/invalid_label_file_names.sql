WITH sensor_files AS (SELECT file_path, count(*) AS n_lines FROM imu_readings GROUP BY file_path),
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
)
SELECT label_file AS file_path, CASE WHEN date_code IS NULL THEN upper(stem) ELSE cow_id END AS cow_text, n_lines
FROM label_keys
WHERE NOT (regexp_full_match(cow_id, 'C[0-9]+') AND date_code IS NOT NULL)
