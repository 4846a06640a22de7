-- Readings of known devices strictly newer than 2026-03-31 00:00 UTC: one summary row.
SELECT count(DISTINCT device_id) AS devices_with_data,
       CASE WHEN count(temperature) > 0 THEN CAST(sum(CAST(temperature * 100 AS BIGINT)) AS DOUBLE) / (100 * count(temperature)) END AS avg_temperature,
       CASE WHEN count(humidity) > 0 THEN CAST(sum(CAST(humidity * 100 AS BIGINT)) AS DOUBLE) / (100 * count(humidity)) END AS avg_humidity,
       max(recorded_at) AS last_reading_time
FROM sensor_readings
WHERE recorded_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' AND device_id IN (SELECT id FROM devices)
