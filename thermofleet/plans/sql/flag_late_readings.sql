-- Late flag (null as false), delivery delay in seconds, and clocks before the year 2000.
SELECT id AS reading_id, device_id, coalesce(is_synced_late, false) AS is_synced_late,
       CAST(epoch(received_at) - epoch(recorded_at) AS BIGINT) AS delay_s,
       recorded_at < TIMESTAMPTZ '2000-01-01 00:00:00+00' AS clock_suspect
FROM sensor_readings
