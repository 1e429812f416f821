WITH lab AS (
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
votes AS (
  SELECT a.cow_id, a.date_code, a.ts_sec, b.behavior AS v, count(*) AS n
  FROM clean_lab a JOIN clean_lab b ON a.cow_id = b.cow_id AND a.date_code = b.date_code AND b.ts_sec BETWEEN a.ts_sec - 2 AND a.ts_sec + 2
  GROUP BY ALL
),
best AS (SELECT cow_id, date_code, ts_sec, arg_min(v, (-n, v)) AS smoothed_behavior FROM votes GROUP BY ALL)
SELECT l.cow_id, l.date_code, l.ts_sec, l.behavior, b.smoothed_behavior
FROM clean_lab l JOIN best b USING (cow_id, date_code, ts_sec)
