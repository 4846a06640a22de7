-- Newest reading per device (recorded_at, then id) and whether it is newer than 2026-04-01 minus 600 s.
SELECT device_id, id AS reading_id, temperature, humidity, battery_level, recorded_at,
       recorded_at > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 600 SECOND AS is_online
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY recorded_at DESC, id DESC) = 1
