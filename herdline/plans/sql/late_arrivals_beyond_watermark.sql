WITH d AS (SELECT file_path, line_no, any_value(timestamp) AS timestamp, min(received_at) AS first_received_at
  FROM field_readings GROUP BY file_path, line_no),
v AS (SELECT file_path, line_no, first_received_at, CAST(floor(CASE WHEN regexp_full_match(timestamp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(timestamp AS DOUBLE)) THEN TRY_CAST(timestamp AS DOUBLE) END) AS BIGINT) AS ts_sec FROM d),
w AS (SELECT *, max(ts_sec) OVER (ORDER BY first_received_at, file_path, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600 AS watermark_sec
  FROM v WHERE ts_sec IS NOT NULL)
SELECT * FROM w WHERE ts_sec < watermark_sec
