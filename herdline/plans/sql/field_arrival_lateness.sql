WITH d AS (SELECT file_path, line_no, any_value(timestamp) AS timestamp, min(received_at) AS first_received_at, count(*) AS deliveries
  FROM field_readings GROUP BY file_path, line_no),
x AS (SELECT *, epoch_us(first_received_at) / 1e6 - CASE WHEN regexp_full_match(timestamp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(timestamp AS DOUBLE)) THEN TRY_CAST(timestamp AS DOUBLE) END AS delay FROM d)
SELECT file_path, count(*) AS n_lines, sum(deliveries) - count(*) AS redelivered, max(delay) AS max_delay_s,
  avg(delay) AS mean_delay_s, count(*) FILTER (WHERE delay > 3600) AS late_lines FROM x GROUP BY file_path
