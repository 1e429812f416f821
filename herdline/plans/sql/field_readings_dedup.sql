SELECT file_path, line_no, arg_min(timestamp, received_at) AS timestamp, arg_min(accel_x_mps2, received_at) AS accel_x_mps2,
  arg_min(accel_y_mps2, received_at) AS accel_y_mps2, arg_min(accel_z_mps2, received_at) AS accel_z_mps2,
  arg_min(mag_x_uT, received_at) AS mag_x_uT, arg_min(mag_y_uT, received_at) AS mag_y_uT, arg_min(mag_z_uT, received_at) AS mag_z_uT,
  min(received_at) AS first_received_at, count(*) AS deliveries
FROM field_readings GROUP BY file_path, line_no
