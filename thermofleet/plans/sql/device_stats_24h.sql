-- Per device in devices: statistics of readings with recorded_at >= 2026-03-31 00:00 UTC (no upper bound).
SELECT d.id AS device_id, count(r.device_id) AS total_readings,
       CASE WHEN count(r.temperature) > 0 THEN CAST(sum(CAST(r.temperature * 100 AS BIGINT)) AS DOUBLE) / (100 * count(r.temperature)) END AS avg_temperature,
       min(r.temperature) AS min_temperature, max(r.temperature) AS max_temperature,
       CASE WHEN count(r.humidity) > 0 THEN CAST(sum(CAST(r.humidity * 100 AS BIGINT)) AS DOUBLE) / (100 * count(r.humidity)) END AS avg_humidity,
       min(r.humidity) AS min_humidity, max(r.humidity) AS max_humidity,
       CASE WHEN count(r.battery_level) > 0 THEN CAST(sum(CAST(r.battery_level * 100 AS BIGINT)) AS DOUBLE) / (100 * count(r.battery_level)) END AS avg_battery
FROM devices d
LEFT JOIN sensor_readings r ON r.device_id = d.id AND r.recorded_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY d.id
