-- One row: all devices, their readings of the last 24 h before 2026-04-01 and weighted means.
SELECT (SELECT count(*) FROM devices) AS total_devices,
       count(*) AS total_readings,
       CASE WHEN count(*) > 0 THEN CAST(sum(CAST(temperature * 100 AS BIGINT)) AS DOUBLE) / (100 * count(temperature)) END AS avg_temperature,
       CASE WHEN count(*) > 0 THEN CAST(sum(CAST(humidity * 100 AS BIGINT)) AS DOUBLE) / (100 * count(humidity)) END AS avg_humidity
FROM sensor_readings
WHERE recorded_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND device_id IN (SELECT id FROM devices)
