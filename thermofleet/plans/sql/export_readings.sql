-- One week of readings of known devices, with the device name.
SELECT r.id, r.device_id, d.device_name, r.recorded_at, r.temperature, r.humidity, r.battery_level, r.signal_strength
FROM sensor_readings r JOIN devices d ON d.id = r.device_id
WHERE r.recorded_at BETWEEN TIMESTAMPTZ '2026-03-24 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 00:00:00+00'
ORDER BY r.device_id, r.recorded_at, r.id
