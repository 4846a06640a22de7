-- Per device and UTC arrival day: readings, sensor errors, late and clock-suspect readings, error share.
SELECT device_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE coalesce(NOT (temperature BETWEEN -40 AND 80 AND humidity BETWEEN 0 AND 100), false)) AS sensor_errors,
       count(*) FILTER (WHERE coalesce(is_synced_late, false)) AS late_readings,
       count(*) FILTER (WHERE recorded_at < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS clock_suspect,
       count(*) FILTER (WHERE coalesce(NOT (temperature BETWEEN -40 AND 80 AND humidity BETWEEN 0 AND 100), false)) / count(*) AS error_share
FROM sensor_readings WHERE received_at IS NOT NULL
GROUP BY 1, 2
