-- Each reading flagged when outside -40..80 degrees or 0..100 % humidity.
SELECT id AS reading_id, device_id, recorded_at,
       coalesce(NOT (temperature BETWEEN -40 AND 80 AND humidity BETWEEN 0 AND 100), false) AS sensor_error
FROM sensor_readings
