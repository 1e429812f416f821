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
marked AS (SELECT *, CASE WHEN lag(ts_sec) OVER w = ts_sec - 1 AND lag(behavior) OVER w = behavior THEN 0 ELSE 1 END AS s
  FROM clean_lab WINDOW w AS (PARTITION BY cow_id, date_code ORDER BY ts_sec)),
runs AS (SELECT *, sum(s) OVER (PARTITION BY cow_id, date_code ORDER BY ts_sec) AS run FROM marked),
bouts AS (SELECT cow_id, date_code, behavior, max(ts_sec) - min(ts_sec) + 1 AS n_seconds FROM runs GROUP BY cow_id, date_code, behavior, run)
SELECT behavior, count(*) AS n_bouts, sum(n_seconds) AS total_seconds, min(n_seconds) AS min_seconds,
  avg(n_seconds) AS mean_seconds, quantile_cont(n_seconds, 0.5) AS median_seconds, max(n_seconds) AS max_seconds
FROM bouts GROUP BY behavior
