SELECT min(reading_id) AS first_reading_id, file_path, timestamp, count(*) AS n_copies
FROM imu_readings
GROUP BY file_path, timestamp, accel_x_mps2, accel_y_mps2, accel_z_mps2, mag_x_uT, mag_y_uT, mag_z_uT
HAVING count(*) >= 2
